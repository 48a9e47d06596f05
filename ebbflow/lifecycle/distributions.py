"""Monthly distributions of customers and revenue by lifecycle state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from ebbflow.functions.calendar import analysis_months
from ebbflow.functions.measures import sum_money
from ebbflow.operators.activity import (
    CUSTOMER,
    is_latest,
    aggregate_monthly_activity,
    months_as_latest,
    months_in_slice,
    with_next_month,
)
from ebbflow.operators.placement import estimate_num_partitions
from ebbflow.operators.timelines import (
    build_customer_timelines,
    aggregate_by_month_and_state,
    with_timeline,
)
from ebbflow.period import Period

# Grouping columns for each level of the store hierarchy.
STORE_LEVELS = {"store": ("region", "store"), "region": ("region",), "total": ()}


def compute_slice_revenue(sales: DataFrame, period: Period) -> DataFrame:
    """Return ``revenue`` per customer and ``month``, exploded to each ``analysis`` month whose slice includes it."""
    num_partitions = estimate_num_partitions(sales, period.slices_per_purchase)
    if num_partitions <= sales.sparkSession.sparkContext.defaultParallelism:
        # Let Spark use even fewer partitions, which reduces merge error in downstream sketches.
        num_partitions = None
    activity = aggregate_monthly_activity(
        sales, period, measures=[sum_money().alias("revenue")], tasks=num_partitions
    )
    return with_timeline(with_next_month(activity), period).withColumn(
        "analysis", explode(months_in_slice(period))
    )


def compute_revenue_by_state(sales: DataFrame, period: Period) -> DataFrame:
    """Compute customer counts, monthly revenue and slice revenue per month and state, counting each sale once."""
    measures = [
        count_if(is_latest()).alias("customers"),
        sum_money(when(col("analysis") == col("month"), col("revenue"))).alias(
            "month_revenue"
        ),
        sum_money().alias("window_revenue"),
    ]
    return aggregate_by_month_and_state(
        compute_slice_revenue(sales, period), period, measures
    )


def compute_window_sensitivity(
    sales: DataFrame, period: Period, window_lengths: Sequence[int] = (6, 12, 24)
) -> DataFrame:
    """Count customers per month and state for each window length in a single pass over the sales."""
    periods = {
        f"timeline_{months}": replace(period, window_months=months)
        for months in window_lengths
    }
    stack_args = ", ".join(f"{months}, timeline_{months}" for months in window_lengths)
    customers = (
        build_customer_timelines(sales, **periods)
        .selectExpr(
            f"stack({len(window_lengths)}, {stack_args}) AS (window_months, timeline)"
        )
        .withColumn("analysis", explode(analysis_months(period)))
    )
    return (
        aggregate_by_month_and_state(
            customers, period, [count("*").alias("customers")], ["window_months"]
        )
        .where("lifecycle_overall IS NOT NULL")
        .select("window_months", "analysis_month", "lifecycle_overall", "customers")
    )


def compute_store_rollup(sales: DataFrame, period: Period) -> DataFrame:
    """Count customers per month and state at the store, region and grand total levels.

    At each level, only a customer's latest row in a group is counted, which avoids a distinct count.
    """
    location_columns = STORE_LEVELS["store"]
    activity = with_timeline(
        aggregate_monthly_activity(sales, period, location_columns), period
    )
    level_structs = []
    for level, columns in reversed(STORE_LEVELS.items()):
        activity = with_next_month(activity, [CUSTOMER, *columns], f"next_in_{level}")
        group_keys = [
            when(lit(name in columns), col(name)).alias(name)
            for name in location_columns
        ]
        level_structs.append(
            struct(
                lit(level).alias("level"),
                *group_keys,
                col(f"next_in_{level}").alias("next_month"),
            )
        )
    activity_by_level = activity.select(
        "timeline", "month", inline(array(*level_structs))
    )
    snapshots = activity_by_level.withColumn(
        "analysis", explode(months_as_latest(period))
    )
    return aggregate_by_month_and_state(
        snapshots, period, [count("*").alias("customers")], ["level", *location_columns]
    )


def compute_buyer_demographics(sales: DataFrame, period: Period) -> DataFrame:
    """Compute monthly buyer counts and revenue by state, gender and age bracket."""
    group_keys = ["gender", "age_bracket"]
    activity = with_timeline(
        aggregate_monthly_activity(
            sales, period, group_keys, [sum_money().alias("revenue")]
        ),
        period,
    )
    buyers = activity.withColumn("analysis", col("month")).where(
        col("analysis") >= period.first
    )
    measures = [count("*").alias("customers"), sum_money().alias("revenue")]
    return aggregate_by_month_and_state(
        buyers, period, measures, group_keys
    ).withColumnRenamed("analysis_month", "order_month")
