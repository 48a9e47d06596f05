"""Tests for the lifecycle state rule and its three implementations against a brute-force reference."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from itertools import product
from random import Random

import pytest

from ebbflow.functions.states import lifecycle_state
from ebbflow.lifecycle.monthly import current_states
from ebbflow.lifecycle.movements import compute_state_intervals
from ebbflow.operators.activity import (
    CUSTOMER,
    get_monthly_snapshots,
    aggregate_monthly_activity,
)
from ebbflow.operators.rolling_counts import compute_rolling_counts
from ebbflow.operators.timelines import state_in_month, with_timeline
from ebbflow.period import Period, first_day_of_month, to_month_index
from ebbflow.plans.sales import to_sales
from tests.comparing import to_multiset
from tests.rows import make_source_df, line

PERIODS = {
    "usual": Period(date(2022, 1, 1), date(2025, 12, 1)),
    "one month": Period(date(2026, 3, 9), date(2026, 3, 9)),
    "eleven years": Period(date(2023, 5, 1), date(2034, 4, 1)),
    "longer history": Period(
        date(2024, 1, 1), date(2029, 12, 1), window_months=6, history_months=12
    ),
    "all history": Period(date(2025, 1, 1), date(2031, 1, 1), history_months=None),
    "no rolling part": Period(date(2022, 1, 1), date(2026, 12, 1), window_months=1),
}


def expected_state(hist: int, roll: int, curr: int) -> str:
    if roll == 0:
        return {(0, 0): "error", (1, 0): "churned", (0, 1): "new", (1, 1): "recovered"}[
            hist > 0, curr > 0
        ]
    return "inactive" if roll + curr == 1 else "recurring"


def brute_force(lines: list[dict], period: Period) -> dict[tuple, tuple]:
    """Return the historical, rolling and current counts and the state for each customer and month index."""
    ids_by_window = defaultdict(lambda: (set(), set(), set()))
    for row, analysis_month in product(lines, range(period.first, period.last + 1)):
        age_months = analysis_month - to_month_index(
            date.fromisoformat(row["order_date"])
        )
        if 0 <= age_months <= period.reach:
            window_idx = (
                0 if age_months >= period.window_months else 1 if age_months > 0 else 2
            )
            ids_by_window[row["customer_cpf"], analysis_month][window_idx].add(
                row["order_line_id"]
            )
    counts = {
        key: [len(ids - {None}) for ids in id_sets]
        for key, id_sets in ids_by_window.items()
    }
    return {key: (*totals, expected_state(*totals)) for key, totals in counts.items()}


@pytest.fixture(scope="module")
def lines() -> list[dict]:
    """Generate order lines with few distinct IDs over many years, so IDs often repeat across months."""
    rng = Random(3)
    start_month = to_month_index(date(2022, 1, 1))
    return [
        line(
            rng.choice(["a", "a", "b", "c", None]),
            first_day_of_month(
                start_month
                + rng.choice([0, 1, 2, 23, 24, 25, 26, 48, 50, rng.randrange(140)])
            ).isoformat(),
            f"customer {customer}",
            brand_name=rng.choice("NS"),
        )
        for customer in range(150)
        for _ in range(rng.randint(1, 7))
    ]


def test_lifecycle_state_for_all_small_counts(spark):
    counts_df = spark.createDataFrame(
        list(product(range(4), repeat=3)),
        "total_hist int, total_roll int, total_curr int",
    )
    for *totals, state in counts_df.withColumn("state", lifecycle_state()).collect():
        assert state == expected_state(*totals)


@pytest.mark.parametrize("period", PERIODS.values(), ids=PERIODS)
def test_rolling_counts_timelines_and_current_states_match_brute_force(
    spark, lines, period
):
    sales_df = to_sales(make_source_df(spark, "order_lines", lines))
    expected = brute_force(lines, period)

    counts_df = compute_rolling_counts(sales_df, period, [CUSTOMER])
    counts = to_multiset(
        counts_df.select(
            CUSTOMER,
            "analysis_month",
            "total_hist",
            "total_roll",
            "total_curr",
            "state",
        )
    )
    assert counts == {
        (customer, first_day_of_month(month), *values): 1
        for (customer, month), values in expected.items()
    }

    snapshots_df = get_monthly_snapshots(
        with_timeline(aggregate_monthly_activity(sales_df, period, ["brand"]), period),
        period,
    )
    states = to_multiset(
        snapshots_df.select(CUSTOMER, "analysis", state_in_month(period).alias("state"))
    )
    assert states == {(*key, values[-1]): 1 for key, values in expected.items()}

    expected_latest = {
        (customer, values[-1]): 1
        for (customer, month), values in expected.items()
        if month == period.last
    }
    assert to_multiset(current_states(sales_df, period)) == expected_latest


def test_state_intervals_for_purchase_scenarios(spark):
    scenarios = {
        "once": [("a", "2022-01-31")],
        "twice in a month": [("a", "2022-01-05"), ("b", "2022-01-20")],
        "back after 24 months": [("a", "2022-01-15"), ("b", "2024-01-10")],
        "back after 25 months": [("a", "2022-01-15"), ("b", "2024-02-10")],
        "two months apart": [("a", "2022-01-15"), ("b", "2022-03-10")],
        "refunded next month": [("a", "2022-01-10"), ("a", "2022-02-10")],
        "no line id": [(None, "2022-01-10")],
    }
    rows = [
        line(line_id, day, customer)
        for customer, purchases in scenarios.items()
        for line_id, day in purchases
    ]
    intervals_df = compute_state_intervals(
        to_sales(make_source_df(spark, "order_lines", rows)),
        Period(date(2022, 1, 1), date(2027, 12, 1)),
    )
    state_history = defaultdict(list)
    for interval in intervals_df.orderBy("valid_from").collect():
        state_history[interval.customer_cpf].append(
            f"{interval.months} {interval.lifecycle_overall}"
        )
    assert state_history == {
        "once": ["1 new", "23 inactive", "1 churned"],
        "twice in a month": ["1 new", "23 recurring", "1 churned"],
        "back after 24 months": [
            "1 new",
            "23 inactive",
            "1 recovered",
            "23 inactive",
            "1 churned",
        ],
        "back after 25 months": [
            "1 new",
            "23 inactive",
            "1 churned",
            "1 new",
            "23 inactive",
            "1 churned",
        ],
        "two months apart": [
            "1 new",
            "1 inactive",
            "22 recurring",
            "2 inactive",
            "1 churned",
        ],
        "refunded next month": ["1 new", "1 recurring", "23 inactive", "1 churned"],
        "no line id": ["25 error"],
    }


def test_period_is_widened_to_whole_months():
    period = Period(date(2024, 1, 20), date(2024, 2, 3))
    assert (period.start, period.end, period.slice_start) == (
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2022, 1, 1),
    )
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2024, 2, 1), date(2024, 1, 31))


def test_period_steps_split_at_gaps_and_max_length():
    period = Period(date(2024, 1, 1), date(2024, 12, 1))
    steps = period.steps([date(2024, month, 1) for month in (1, 2, 3, 5, 6, 9)], 2)
    assert [(step.start.month, step.end.month) for step in steps] == [
        (1, 2),
        (3, 3),
        (5, 6),
        (9, 9),
    ]
