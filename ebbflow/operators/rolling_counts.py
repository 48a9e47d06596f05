"""Exact distinct counts of order lines in the historical, rolling and current parts of each month's slice.

Distinct counts are not additive across months, because a line id can recur for a refund or a second
portion. Tagging each occurrence with the month of the id's previous occurrence makes them additive: an
id is counted only at its first occurrence within each part. The ids can then be dropped, so downstream
steps handle a few rows per customer and month, regardless of how many lines the customer has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    expr,
    posexplode,
    sort_array,
    struct,
)

from ebbflow.functions.calendar import in_slice, month_date, month_number
from ebbflow.functions.states import lifecycle_state, slice_conditions
from ebbflow.operators.activity import months_in_slice
from ebbflow.operators.placement import estimate_num_partitions
from ebbflow.period import Period

_LEVEL = ("dimension", "dimension_value")


def compute_rolling_counts(
    sales: DataFrame,
    period: Period,
    keys: Sequence[str],
    dimensions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count distinct order lines for each key and ``analysis_month`` with rows in its slice.

    The result has ``total_hist``, ``total_roll`` and ``total_curr``, the derived ``state``, and the
    slice's ``first_order_date`` and ``last_order_date``. If ``dimensions`` (a mapping of names to columns)
    is given, the result is further grouped by ``dimension`` and non-null ``dimension_value``.
    """
    sales = sales.where(in_slice(period))
    dimensions = dimensions or {}
    num_partitions = estimate_num_partitions(
        sales, period.slices_per_purchase * max(len(dimensions), 1)
    )
    occurrences = _count_occurrences(sales, keys, dimensions)
    if dimensions:
        keys = [*keys, *_LEVEL]
        occurrences = occurrences.where("dimension_value IS NOT NULL")
    in_part = slice_conditions("analysis - month", period)
    already_counted = slice_conditions("analysis - previous_month", period)
    totals = [
        expr(
            f"sum(if({in_part[part]} AND NOT coalesce({already_counted[part]}, false), ids, 0)) AS total_{part}"
        )
        for part in in_part
    ]
    return (
        occurrences.repartition(num_partitions, *keys)
        .withColumn("analysis", explode(months_in_slice(period)))
        .groupBy(*keys, "analysis")
        .agg(
            *totals,
            F.min("first_date").alias("first_order_date"),
            F.max("last_date").alias("last_order_date"),
        )
        .withColumns(
            {"analysis_month": month_date("analysis"), "state": lifecycle_state()}
        )
        .drop("analysis")
    )


def _count_occurrences(
    sales: DataFrame, keys: Sequence[str], dimensions: Mapping[str, str]
) -> DataFrame:
    """Count line ids per key, dimension value, ``month`` and the ``previous_month`` in which they occurred.

    Each line is shuffled once, before it is expanded into one row per dimension.
    """
    sale = struct("order_date", *dimensions.values())
    lines = sales.groupBy(*keys, "order_line_id").agg(collect_set(sale).alias("sales"))
    stack_args = [
        f"'{name}', sort_array(arrays_zip(sales.{column}, sales.order_date))::array<struct<value string, day date>>"
        for name, column in dimensions.items()
    ]
    if dimensions:
        lines = lines.selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (dimension, seen)",
        )
        previous_day_sql = "if(get(seen, index - 1).value = sale.value, get(seen, index - 1).day, null)"
        column_exprs = {
            "dimension_value": "sale.value",
            "day": "sale.day",
            "previous_day": previous_day_sql,
        }
    else:
        lines = lines.withColumn("seen", sort_array("sales.order_date"))
        column_exprs = {"day": "sale", "previous_day": "get(seen, index - 1)"}
    month_cols = [
        month_number("day").alias("month"),
        month_number("previous_day").alias("previous_month"),
    ]
    return (
        lines.select("*", posexplode("seen").alias("index", "sale"))
        .withColumns({name: expr(sql) for name, sql in column_exprs.items()})
        .groupBy(*keys, *(_LEVEL if dimensions else ()), *month_cols)
        .agg(
            count("order_line_id").alias("ids"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
