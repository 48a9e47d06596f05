"""Calendar arithmetic on columns. Months are indexed as in :mod:`ebbflow.period`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, trunc

from ebbflow.period import Period


def date_literal(value: date) -> Column:
    """Return a date as a literal column. Works for any year."""
    return expr(f"DATE '{value.isoformat()}'")


def collect_distinct_dates(df: DataFrame, date_col: str = "order_date") -> list[date]:
    """Collect a column's distinct dates in sorted order. The result size is bounded by the date range."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def in_dates(date_col: str, dates: Sequence[date]) -> Column:
    """Return a predicate matching any of the given dates. Scans can use it for pruning."""
    return expr(
        f"{date_col} IN ({', '.join(f"DATE '{value}'" for value in dates) or 'NULL'})"
    )


def order_periods() -> dict[str, Column]:
    """Return ``order_date`` truncated to month and week. These columns are cheaper to derive than to shuffle."""
    return {
        "order_month": trunc("order_date", "month"),
        "order_week": trunc("order_date", "week"),
    }


def month_number(date_col: str) -> Column:
    """Convert a date column to its month index."""
    return expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_date(month_index: str) -> Column:
    """Convert a month index to the first day of that month."""
    return expr(f"make_date(({month_index}) div 12, ({month_index}) % 12 + 1, 1)")


def analysis_months(period: Period, first: str = "null", last: str = "null") -> Column:
    """Return the period's month indexes from ``first`` through ``last``, or null if there are none.

    Both bounds are SQL expressions. A null bound leaves that end open.
    """
    low = f"greatest({first}, {period.first})"
    high = f"least({last}, {period.last})"
    return expr(f"if({low} <= {high}, sequence({low}, {high}, 1), null)")


def in_slice(period: Period) -> Column:
    """Return a predicate for ``order_date`` within the period or its lookback. Scans can use it for pruning."""
    return col("order_date").between(date_literal(period.slice_start), period.end)


def in_period(period: Period) -> Column:
    """Return a predicate for ``order_date`` within the period."""
    return col("order_date").between(period.start, period.end)


def through_period_end(period: Period) -> Column:
    """Return a predicate for ``order_date`` on or before the period's end."""
    return col("order_date") <= period.end
