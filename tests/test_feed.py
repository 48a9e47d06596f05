"""Tests for parsing, exporting and generating flat CSV orders."""

from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from ebbflow.feed import loading, sample
from ebbflow.feed.parsing import HEADER, accepted, parse_lines
from ebbflow.functions.attributes import product_type
from ebbflow.sources.csv_files import read_csv, write_csv
from ebbflow.sources.schemas import FLAT_ORDERS
from tests.comparing import to_multiset
from tests.rows import make_source_df


def make_csv_record(**fields: str) -> str:
    return ",".join(fields.get(name, "") for name in FLAT_ORDERS)


def feed(spark, csv_lines):
    rows = [
        {
            "record_id": index,
            "file_name": "a.csv",
            "line_number": index + 1,
            "line_text": text,
        }
        for index, text in enumerate(csv_lines)
    ]
    return make_source_df(spark, "order_csv_lines", rows)


def test_parser_casts_fields_and_preserves_values(spark):
    cases = [
        ("customer_cpf", "00123", "00123"),
        ("store_name", " a\\ ", " a\\ "),
        ("store_name", '"a, ""b"""', 'a, "b"'),
        ("store_name", '""""', '"'),
        ("store_name", '""', None),
        ("store_name", '"two\nlines"', "two\nlines"),
        ("order_status", '"' + 'x"",' * 50_000 + '"', 'x",' * 50_000),
        ("order_date", "2024-02-29", date(2024, 2, 29)),
        ("order_date", '"0001-01-01"', date(1, 1, 1)),
        ("order_date", "1582-10-10", date(1582, 10, 10)),
        ("revenue_amount", "-9999999999999999.9", Decimal("-9999999999999999.90")),
        ("quantity", "-000000000000000007", -7),
        ("is_excluded", "tRUE", True),
    ]
    parsed_df = parse_lines(
        feed(spark, [make_csv_record(**{name: text}) for name, text, _ in cases])
    )
    for row, (name, _, expected) in zip(
        parsed_df.orderBy("record_id").toArrow().to_pylist(), cases, strict=True
    ):
        assert (row["outcome"], row[name]) == ("accepted", expected)


def test_invalid_lines_have_rejection_reason_and_null_fields(spark):
    # These lines are deliberately malformed.
    lines_by_outcome = {
        "skipped": ["", HEADER],
        "shape": [
            " ",
            make_csv_record() + ",",
            make_csv_record()[1:],
            *(
                make_csv_record(store_name=text, quantity="x")
                for text in ('"open', 'mid"dle', '"a"b', ' "a"', '"a" ', '"""')
            ),
        ],
        "value": [
            HEADER.upper(),
            *(
                make_csv_record(order_date=text)
                for text in (
                    "2023-02-29",
                    "2023-2-01",
                    "0000-01-01",
                    "2023-01-01 ",
                    "2023",
                )
            ),
            *(
                make_csv_record(revenue_amount=text)
                for text in ("1.", ".5", "+1", "1.001", "1e2", "1" * 17, '"1,5"', "NaN")
            ),
            *(
                make_csv_record(quantity=text)
                for text in ("1.0", "1" * 19, "٣", '"1\n"', "-")
            ),
            *(make_csv_record(is_excluded=text) for text in ("1", "yes", "t", "true ")),
        ],
    }
    expected = {
        text: outcome for outcome, texts in lines_by_outcome.items() for text in texts
    }
    parsed_rows = parse_lines(feed(spark, expected)).collect()
    assert {row.line_text: row.outcome for row in parsed_rows} == expected
    assert {row[name] for row in parsed_rows for name in FLAT_ORDERS} == {None}


def test_ingest_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    lines_df = feed(spark, [HEADER, make_csv_record(quantity="2"), "too,short"])
    for _ in range(2):
        valid_df, quarantined_df = loading.ingest(lines_df, str(tmp_path))
    assert valid_df.select("line_number", "quantity").collect() == [(2, 2)]
    assert quarantined_df.collect() == [(2, "a.csv", 3, "too,short", "shape")]


def test_enrichment_preserves_feed_channel(spark):
    sale = {
        "order_date": "2024-01-02",
        "customer_cpf": "007",
        "market_segment": "B2C",
        "is_excluded": "False",
    }
    sale |= {"booking_channel": "DIGITAL", "order_status": "FULFILLED"}
    input_rows = [
        ("a", "ana", "Mail", "spring"),
        ("b", "ana", "Search", "summer"),
        ("c", "", "Social", "autumn"),
    ]
    columns = ("order_line_id", "customer_id", "channel_group", "campaign_non_direct")
    lines_df = feed(
        spark,
        [make_csv_record(**sale, **dict(zip(columns, row))) for row in input_rows],
    )
    enriched_df = loading.to_customer_orders(accepted(parse_lines(lines_df)))
    assert to_multiset(enriched_df.select(*columns).fillna("")) == dict.fromkeys(
        input_rows, 1
    )


def test_csv_export_round_trips_edge_case_strings_in_spark_and_python(spark, tmp_path):
    fragments = ["", " ", ",", '"', "\\", "\n", "\r", "#", "\t", "é", "007"]
    texts = sorted({"".join(parts) for parts in product(fragments, repeat=3)})
    texts += ["null", "first", "﻿x", "a\x00b", "x" * 3_000_000, None]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "first string, last string"
    )
    write_csv(df.limit(5), str(tmp_path / "csv"))
    write_csv(df, str(tmp_path / "csv"), rows_per_file=100)

    expected_df = df.selectExpr("nullif(first, '')", "nullif(last, '')")
    assert to_multiset(
        read_csv(spark, str(tmp_path / "csv"), dict(df.dtypes))
    ) == to_multiset(expected_df)

    csv.field_size_limit(4_000_000)
    records = []
    for path in (tmp_path / "csv").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file, strict=True)
        assert header == ["first", "last"]
        records += data_rows
    assert sorted(records) == sorted([text or ""] * 2 for text in texts)


def test_sample_orders_are_deterministic_per_seed(spark):
    baseline = to_multiset(sample.generate_sample_orders(spark, 50))
    assert baseline != to_multiset(sample.generate_sample_orders(spark, 50, seed=1))
    assert baseline <= to_multiset(sample.generate_sample_orders(spark, 77))


def test_sample_orders_match_expected_distributions(spark):
    orders_df = sample.generate_sample_orders(spark, 20_000)
    assert dict(orders_df.dtypes) == FLAT_ORDERS
    pdf = orders_df.withColumns(
        {"type": product_type(), "price": col("revenue_amount").cast("double")}
    ).toPandas()

    assert len(pdf) / 20_000 == pytest.approx(3.35, abs=0.08)
    assert pdf.order_line_id.is_unique
    assert (
        len(pdf[["customer_cpf", "customer_birthdate", "store_name"]].drop_duplicates())
        == 20_000
    )
    assert pdf.customer_cpf.nunique() == 20_000
    assert (
        len(pdf[["store_name", "region_name"]].drop_duplicates()) == sample.NUM_STORES
    )
    assert (100 * pdf.booking_channel.value_counts(True)).to_dict() == pytest.approx(
        sample.BOOKING_CHANNELS, abs=1
    )
    assert (pdf.channel_group.notna() == (pdf.booking_channel == "DIGITAL")).all()
    assert (pdf.health_plan_name.notna() == (pdf.payment_method == "health_plan")).all()
    assert (pdf.order_date.min(), pdf.order_date.max()) == (
        date(2022, 1, 1),
        date(2025, 12, 31),
    )
    for type_name, prices in pdf.groupby("type").price:
        assert (prices.min(), prices.max()) == pytest.approx(
            sample.PRICE_RANGES[type_name], abs=1
        )
