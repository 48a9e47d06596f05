"""Small synthetic source tables with a high rate of data quality issues.

The data includes nulls in every nullable column, exact duplicates, line IDs reused across months
and customers, near-miss codes, special characters, late-arriving rows, and a skewed account that
holds a third of the rows.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from ebbflow.feed.parsing import HEADER
from ebbflow.sources.schemas import FLAT_ORDERS

# Use few distinct dates to keep date-partitioned tables small. They include window and period boundaries.
DAYS = [date.fromisoformat(day) for day in """
        2021-12-15 2021-12-31 2022-01-01 2022-01-31 2022-02-01 2022-03-15 2022-07-04 2022-12-31 2023-01-01 2023-06-30
        2023-07-01 2023-11-30 2023-12-01 2024-01-01 2024-01-02 2024-01-08 2024-01-31 2024-02-29 2024-03-31 2024-07-04
        2024-12-30 2024-12-31 2025-01-01 2025-06-30 2025-07-01 2025-10-02 2025-10-03 2025-11-15 2025-12-31 2026-01-01
    """.split()]
BUYERS = [f"{number:04d}" for number in range(120)] + [
    "",
    "0007 ",
    "é",
    "～",
    "\U0001f600",
]
NEVER_NULL = {"loaded_at", "order_id", "event_date"}
CHANNELS = ["Search", "search", "Mail", "Social", "", "Unidentified", "converted"]
CAMPAIGNS = ["spring", "été", "", None]
BOOKING_CHANNELS = ["DIGITAL"] * 5 + [
    "digital",
    "DIGITAL ",
    "call_center",
    "KIOSK",
    "WHOLESALE",
    "partner_api",
]
STATUSES = ["FULFILLED"] * 5 + ["OPEN", "CANCELLED", "cancelled"]
LINE_VALUES = {
    "customer_gender": ["F"] * 8 + ["M", "U"],
    "customer_birthdate": ["1990-12-31"] * 8
    + ["2020-01-01", "2024-06-01", "1933-01-01", "2007-05-05", "1500-03-01"],
    "brand_name": ["North", "North", "north", "South", "", "～", "\U0001f600"],
    "region_name": ["Coast", "Hills"],
    "store_name": ["Pier", "Pier", "Mall", " Mall", "Église"],
    "product_category": [
        "Supplement",
        "Herbal SUPPLEMENTS",
        "Device repair service",
        "Lab services",
        'Books, "calm" shelf',
        "Tea\r\nwith a \\ note\n",
        "",
    ],
    "payment_method": ["credit_card"] * 2
    + ["Credit_Card", "store_wallet", "HEALTH_PLAN", "cash", "store_wallet "],
    "health_plan_name": ["Basic", "error", ""],
    "fulfillment_type": ["Counter", "Counter", "By DELIVERY"],
    "cluster_name": ["Street"] * 4 + ["At-Home"],
    "market_segment": ["B2C"] * 12 + ["PREMIUM"] * 5 + ["B2B", "b2c"],
    "is_excluded": [False] * 19 + [True],
    "revenue_amount": ["10.00", "10.00", "0.00", "-10.00", "0.05", "199.99", "1234.56"],
    "quantity": [1, 1, 2, 0, -1],
}


def make_messy_tables(seed: int = 7, num_lines: int = 900) -> dict[str, list[dict]]:
    """Generate rows for every source, keyed by table name."""
    rng = Random(seed)
    order_lines = []
    for index in range(num_lines):
        order_lines.append(_make_line(rng, index, order_lines))
    headers = [
        _make_header(rng, order_lines, index) for index in range(num_lines * 2 // 3)
    ]
    tables = {
        "order_lines": order_lines,
        "order_headers": headers,
        "web_sessions": [
            _make_session(rng, rng.choice(headers)) for _ in range(num_lines)
        ],
        "crm_interactions": [
            _make_interaction(rng, rng.choice(order_lines))
            for _ in range(num_lines // 2)
        ],
    }
    tables = {
        name: _inject_nulls_and_duplicates(rng, rows) for name, rows in tables.items()
    }
    tables["order_csv_lines"] = _make_csv_records(
        rng, tables["order_lines"][: num_lines // 2]
    )
    tables["crm_sends"] = _inject_nulls_and_duplicates(
        rng, [_make_send(rng, index) for index in range(num_lines)]
    )
    for name, rows in _make_bundle_orders(rng, first_number=num_lines).items():
        tables[name] += _inject_nulls_and_duplicates(rng, rows)
    return tables


def _random_loaded_at(rng: Random, day: date) -> datetime:
    delay_days = rng.choice([0, 0, 0, 1, 30, 45, 400, 800])
    return datetime(day.year, day.month, day.day) + timedelta(
        days=delay_days, microseconds=rng.choice([0, 0, 1])
    )


def _make_line(rng: Random, index: int, previous_lines: list[dict]) -> dict:
    customer = rng.choices(
        ["house", rng.choice(BUYERS), rng.choice(["-2", "-1", "0"])], [34, 64, 2]
    )[0]
    day = rng.choice(DAYS)
    row = {
        "order_line_id": f"L{index}" if index else "",
        "order_date": day,
        "customer_cpf": customer,
        "customer_id": customer if rng.random() < 0.92 else rng.choice(BUYERS),
        "loaded_at": _random_loaded_at(rng, day),
        **{name: rng.choice(values) for name, values in LINE_VALUES.items()},
    }
    if previous_lines and rng.random() < 0.3:
        changed_columns = rng.choice(
            [
                ["order_date", "loaded_at"],
                rng.sample(sorted(row), 2),
                ["revenue_amount"],
            ]
        )
        return rng.choice(previous_lines) | {
            name: row[name] for name in changed_columns
        }
    return row


def _make_header(rng: Random, lines: list[dict], index: int) -> dict:
    order_line = lines[index]
    extra_ids = [
        rng.choice(lines)["order_line_id"],
        f" {order_line['order_line_id']}",
        f"unknown {index % 9}",
        "",
    ]
    line_ids = ";".join(
        [
            order_line["order_line_id"],
            *rng.sample(extra_ids, rng.choice([0, 0, 0, 1, 2])),
        ]
    )
    return {
        "order_id": rng.choice(
            [index, index, index, max(index - 1, 0), -index, index * 700_001]
        ),
        "customer_id": order_line["customer_id"],
        "created_at": datetime.fromisoformat(
            f"{order_line['order_date']} {rng.choice(['00:00', '23:59:59.999999'])}"
        ),
        "booking_channel": rng.choice(BOOKING_CHANNELS),
        "order_status": rng.choice(STATUSES),
        "fulfilled_product_ids": rng.choice(
            [line_ids, line_ids, order_line["order_line_id"], None, ""]
        ),
        "ordered_product_ids": line_ids,
        "loaded_at": _random_loaded_at(rng, order_line["order_date"]),
    }


def _make_bundle_orders(rng: Random, first_number: int) -> dict[str, list[dict]]:
    """Generate four-line orders from a few categories so that the data contains frequent itemsets."""
    categories = LINE_VALUES["product_category"][-4:]
    lines = [
        _make_line(rng, first_number + n, []) | {"product_category": categories[n % 4]}
        for n in range(96)
    ]
    headers = [
        _make_header(rng, lines, start)
        | {"order_id": first_number + start}
        | {
            "fulfilled_product_ids": ";".join(
                line["order_line_id"] for line in lines[start : start + 4]
            )
        }
        for start in range(0, len(lines), 4)
    ]
    return {"order_lines": lines, "order_headers": headers}


def _make_session(rng: Random, header: dict) -> dict:
    day = header["created_at"].date() - timedelta(
        days=rng.choice([0, 0, 0, 1, 29, 30, 31, -1])
    )
    return {
        "event_date": day,
        "user_id": (
            header["customer_id"]
            if rng.random() < 0.9
            else f"browser {rng.randrange(20)}"
        ),
        "ga_session_id": rng.randrange(3),
        "channel_group": rng.choice(CHANNELS),
        "campaign_non_direct": rng.choice(CAMPAIGNS),
        "loaded_at": _random_loaded_at(rng, day),
    }


def _make_interaction(rng: Random, line: dict) -> dict:
    return {
        "customer_cpf": (
            line["customer_cpf"] if rng.random() < 0.9 else rng.choice(BUYERS)
        ),
        "order_line_id": line["order_line_id"] if rng.random() < 0.95 else "unknown",
        "journey": rng.choice(["welcome", "refill", "it's time"]),
        "channel": rng.choice(["mail", "MAIL", "text"]),
        "interaction_group": rng.choice(["treated", "treated", "control", "Control"]),
        "loaded_at": _random_loaded_at(rng, line["order_date"]),
    }


def _make_send(rng: Random, send_id: int) -> dict:
    day = rng.choice(DAYS)
    return {
        "send_id": send_id,
        "customer_cpf": rng.choice([*BUYERS, "house", "-1"]),
        "journey": rng.choice(["welcome", "refill", "it's time"]),
        "interaction_group": rng.choice(
            ["treated", "treated", "control", "control", "Control"]
        ),
        "is_randomized": rng.random() < 0.8,
        "sent_at": f"{day} 23:59:59",
        "loaded_at": _random_loaded_at(rng, day),
    }


def _inject_nulls_and_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Return the rows with random values set to null and some rows duplicated."""
    null_rates = {"order_line_id": 0.1} | dict.fromkeys(NEVER_NULL, 0)
    rows_with_nulls = [
        {
            name: None if rng.random() < null_rates.get(name, 0.03) else row[name]
            for name in row
        }
        for row in rows
    ]
    return rows_with_nulls + rng.choices(rows_with_nulls, k=len(rows_with_nulls) // 10)


def _make_csv_records(rng: Random, lines: list[dict]) -> list[dict]:
    """Serialize order lines as CSV records, deliberately making about a quarter malformed or skippable."""
    invalid_values = [
        {"order_date": "2023-02-29"},
        {"order_date": "2023-1-05"},
        {"customer_birthdate": "0000-01-01"},
        {"revenue_amount": "1e3"},
        {"revenue_amount": "1.005"},
        {"quantity": " 1"},
        {"is_excluded": "no"},
    ]
    records = []
    for index, line in enumerate(lines):
        fields = line | {
            "order_id": f"SO{index // 2}",
            "booking_channel": rng.choice(BOOKING_CHANNELS),
            "channel_group": rng.choice(CHANNELS),
            "campaign_non_direct": rng.choice(CAMPAIGNS),
            "order_status": rng.choice(STATUSES),
        }
        if rng.random() < 0.1:
            fields |= rng.choice(invalid_values)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            fields[name] for name in FLAT_ORDERS
        )
        text = buffer.getvalue().removesuffix("\r\n")
        if rng.random() < 0.15:
            text = rng.choice(
                [
                    "",
                    HEADER,
                    f"{text},",
                    text.rpartition(",")[0],
                    f'"{text}',
                    f'x"y{text}',
                    " ",
                ]
            )
        name = (
            rng.choice(["2024.csv", "2024.csv", "a b+c%20:é.csv", "_late.csv"])
            if text
            else "blank.csv"
        )
        records.append(
            {
                "record_id": index,
                "file_name": name,
                "line_number": index + 1,
                "line_text": text,
            }
        )
    return records
