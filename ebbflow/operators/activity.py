"""Aggregate sales per customer and month or day, and map the resulting rows to analysis months.

Aggregation starts on the map side and the number of months or days bounds its output per customer,
even for an account with a third of all order lines. Downstream per-customer windows are safe from skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from ebbflow.functions.calendar import analysis_months, in_slice
from ebbflow.period import Period

CUSTOMER = "customer_cpf"


def aggregate_monthly_activity(
    sales: DataFrame,
    period: Period,
    details: Sequence[str] = (),
    measures: Sequence[Column] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate sales per customer, ``details`` and ``month`` into line ids ``min_id``, ``max_id`` and measures.

    ``details`` are columns with low cardinality per customer, such as the brand. The result is partitioned
    by customer for reuse by downstream windows and aggregations. ``tasks`` sets the partition count, if given.
    """
    grouped = sales.where(in_slice(period)).groupBy(CUSTOMER, *details, "month")
    activity = grouped.agg(
        F.min("order_line_id").alias("min_id"),
        F.max("order_line_id").alias("max_id"),
        *measures,
    )
    return (
        activity.repartition(tasks, CUSTOMER)
        if tasks
        else activity.repartition(CUSTOMER)
    )


def aggregate_daily_purchases(
    sales: DataFrame, measures: Sequence[Column] = (), details: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales per customer, ``details`` and ``order_date``, partitioned by customer."""
    keys = [CUSTOMER, *details, "order_date"]
    daily_purchases = (
        sales.groupBy(*keys).agg(*measures)
        if measures
        else sales.select(*keys).distinct()
    )
    return daily_purchases.repartition(CUSTOMER)


def with_next_month(
    activity: DataFrame, keys: Sequence[str] = (CUSTOMER,), name: str = "next_month"
) -> DataFrame:
    """Add the month of the key's next activity row; null on its last row."""
    return activity.selectExpr(
        "*",
        f"lead(month) OVER (PARTITION BY {', '.join(keys)} ORDER BY month) AS {name}",
    )


def months_in_slice(period: Period) -> Column:
    """Return the analysis months whose slice contains the activity row."""
    return analysis_months(period, "month", f"month + {period.reach}")


def months_as_latest(period: Period) -> Column:
    """Return the analysis months in whose slice the row is the latest for its key. Requires ``next_month``."""
    return analysis_months(
        period, "month", f"least(next_month - 1, month + {period.reach})"
    )


def is_latest(next_month_col: str = "next_month") -> Column:
    """Return whether the row is the latest for its key in the ``analysis`` slice. Useful for counting distinct keys."""
    return expr(f"{next_month_col} IS NULL OR analysis < {next_month_col}")


def get_monthly_snapshots(
    activity: DataFrame, period: Period, keys: Sequence[str] = (CUSTOMER,)
) -> DataFrame:
    """Return the latest row in the slice, if any, for each key and ``analysis`` month number."""
    return with_next_month(activity, keys).withColumn(
        "analysis", explode(months_as_latest(period))
    )
