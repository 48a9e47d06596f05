"""Household resolution: group tax ids that are linked by shared accounts, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    when,
)

from ebbflow.functions.measures import sum_integers
from ebbflow.operators.activity import (
    CUSTOMER,
    is_latest,
    aggregate_monthly_activity,
    months_in_slice,
    with_next_month,
)
from ebbflow.operators.components import find_linked_groups
from ebbflow.operators.joins import lookup_join
from ebbflow.operators.timelines import aggregate_by_month_and_state, with_timeline
from ebbflow.period import Period
from ebbflow.sources.folders import ScratchSpace

ACCOUNT_KEY = "customer_id"


def resolve_households(sales: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each tax id with its household's id (the smallest tax id), member count and account count."""
    edges = scratch.keep(sales.select(CUSTOMER, ACCOUNT_KEY).distinct())
    edges = _with_household(
        edges, find_linked_groups(edges, CUSTOMER, ACCOUNT_KEY, scratch)
    )
    household_sizes = edges.groupBy("group_id").agg(
        count_distinct(CUSTOMER).alias("group_size"),
        count_distinct(ACCOUNT_KEY).alias("accounts"),
    )
    return lookup_join(
        edges.select(CUSTOMER, "group_id").distinct(),
        household_sizes,
        ["group_id"],
        "inner",
    )


def count_household_states(
    sales: DataFrame, period: Period, scratch: ScratchSpace
) -> DataFrame:
    """Count households per month and lifecycle state, along with their tax ids that have rows in the slice.

    Members are pre-aggregated by purchase month and next purchase month, so a household's row count
    is bounded by the number of month pairs, regardless of its size.
    """
    member_activity = with_next_month(
        aggregate_monthly_activity(sales, period), name="members_next_month"
    )
    household_activity = (
        _with_household(
            member_activity, find_linked_groups(sales, CUSTOMER, ACCOUNT_KEY, scratch)
        )
        .groupBy("group_id", "month", "members_next_month")
        .agg(
            F.min("min_id").alias("min_id"),
            F.max("max_id").alias("max_id"),
            count("*").alias("members"),
        )
    )
    households = with_timeline(
        with_next_month(household_activity, ["group_id"]), period, ["group_id"]
    )
    measures = [
        count_if(is_latest()).alias("households"),
        sum_integers(when(is_latest("members_next_month"), col("members"))).alias(
            "customers"
        ),
    ]
    months = households.withColumn("analysis", explode(months_in_slice(period)))
    return aggregate_by_month_and_state(months, period, measures).withColumnRenamed(
        "lifecycle_overall", "state"
    )


def _with_household(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the household id as ``group_id``. A tax id with no shared account forms a single-member household."""
    return lookup_join(df, groups, [CUSTOMER]).withColumn(
        "group_id", coalesce("group_id", CUSTOMER)
    )
