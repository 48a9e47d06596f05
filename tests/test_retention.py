"""Tests for the revenue bridge and revenue tiers using known purchase histories."""

from __future__ import annotations

from datetime import date

from ebbflow.customers.concentration import compute_revenue_tiers
from ebbflow.customers.retention import compute_revenue_bridge
from ebbflow.period import Period
from ebbflow.plans.sales import to_sales
from ebbflow.sources.folders import ScratchSpace
from tests.comparing import to_multiset
from tests.rows import make_source_df, line


def test_revenue_bridge_aligns_years_to_period_end(spark):
    order_dates = ["2023-06-30", "2024-06-30", "2024-07-01", "2025-07-01"]
    amounts_by_customer = {
        "new": [None, None, "1", "99"],
        "returned": ["99", None, "2", None],
        "lost": ["99", "3", None, "99"],
        "expanded": [None, "0", "4", None],
        "steady": [None, "5", "5", None],
        "contracted": [None, "6", "-1", None],
        "long gone": ["99", None, None, None],
    }
    lines = [
        line(None, day, customer, revenue_amount=amount)
        for customer, amounts in amounts_by_customer.items()
        for day, amount in zip(order_dates, amounts)
        if amount
    ]
    bridge_df = compute_revenue_bridge(
        to_sales(make_source_df(spark, "order_lines", lines)),
        Period(date(2023, 7, 1), date(2025, 6, 30)),
    )
    revenues = {
        name: [int(amount or 0) for amount in amounts[1:3]]
        for name, amounts in amounts_by_customer.items()
        if name != "long gone"
    }
    end_month = date(2025, 6, 1)
    assert to_multiset(bridge_df) == {
        (end_month, name, 1, prev, curr, curr - prev): 1
        for name, (prev, curr) in revenues.items()
    }


def test_revenue_tiers_are_equal_sized_with_ties_and_refunds(spark):
    purchases = zip("aabcdef", ["4", "3", "2", "2", "2", None, "-3"])
    lines = [
        line(None, "2024-05-05", customer, revenue_amount=amount)
        for customer, amount in purchases
    ]
    tiers_df = compute_revenue_tiers(
        to_sales(make_source_df(spark, "order_lines", lines)),
        ScratchSpace(spark),
        tiers=3,
    )
    assert sorted(to_multiset(tiers_df)) == [
        (2024, 1, 2, 2, 9, 0.9, 0.9),
        (2024, 2, 2, 2, 4, 0.4, 1.3),
        (2024, 3, 2, -3, -3, -0.3, 1.0),
    ]
