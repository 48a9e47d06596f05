"""Sums and ratios with the types and null handling that all reports share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY_TYPE = "decimal(38,2)"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal money type, treating null as 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def sum_money(amount: Column | str = "revenue") -> Column:
    """Sum an amount as the decimal money type, returning 0 for empty or all-null input."""
    return to_money(F.sum(amount))


def sum_integers(column: Column | str) -> Column:
    """Sum an integer column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def share_of_group(count_col: str, group_cols: Sequence[str]) -> Column:
    """Return each row's share of its group's total. Intended for results that are already aggregated."""
    return ratio(count_col, F.sum(count_col).over(Window.partitionBy(*group_cols)))
