"""Reports comparing a customer's state within a brand, product type or modality with their other states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    when,
)

from ebbflow.functions.attributes import HOME_DELIVERY
from ebbflow.functions.calendar import month_date
from ebbflow.functions.measures import ratio
from ebbflow.functions.states import ACTIVE_STATES, CHURNED, NEW, RECURRING
from ebbflow.operators.activity import (
    CUSTOMER,
    get_monthly_snapshots,
    aggregate_monthly_activity,
)
from ebbflow.operators.timelines import state_in_month, with_timeline
from ebbflow.period import Period


def compute_brand_churn(sales: DataFrame, period: Period) -> DataFrame:
    """Compute monthly churn per brand, including how many of its churned customers have not churned overall."""
    activity = _build_dimension_and_overall_timelines(sales, period, "brand").where(
        "brand IS NOT NULL"
    )
    is_brand_churned = state_in_month(period, timeline="own_timeline") == CHURNED
    return (
        get_monthly_snapshots(activity, period, [CUSTOMER, "brand"])
        .groupBy("analysis", "brand")
        .agg(
            count("*").alias("customers"),
            count_if(is_brand_churned).alias("churned_customers"),
            count_if(is_brand_churned & (state_in_month(period) != CHURNED)).alias(
                "still_active"
            ),
        )
        .select(month_date("analysis").alias("analysis_month"), "*")
        .withColumn(
            "churn_rate_pct", ratio(100 * col("churned_customers"), "customers")
        )
        .drop("analysis")
    )


def count_cross_sell_paths(sales: DataFrame, period: Period) -> DataFrame:
    """Count recurring customers new to a product type, by each type bought earlier in the rolling window."""
    lookback_window = (
        Window.partitionBy(CUSTOMER)
        .orderBy("month")
        .rangeBetween(1 - period.window_months, -1)
    )
    types_bought = collect_set(when(isnotnull("min_id"), col("product_type"))).over(
        lookback_window
    )
    return (
        _build_dimension_and_overall_timelines(sales, period, "product_type")
        .withColumn("types_bought", types_bought)
        .where(col("month") >= period.first)
        .where(
            (state_in_month(period, "month") == RECURRING)
            & (state_in_month(period, "month", "own_timeline") == NEW)
        )
        .select(
            month_date("month").alias("analysis_month"),
            explode("types_bought").alias("from_type"),
            col("product_type").alias("to_type"),
        )
        .groupBy("analysis_month", "from_type", "to_type")
        .agg(count("*").alias("customers"))
    )


def count_modality_lapses(sales: DataFrame, period: Period) -> DataFrame:
    """Return each month's customers who churned from home delivery or pickup but are active in the other."""
    keys = [CUSTOMER, "fulfillment_modality"]
    last_order_date = F.max("order_date").alias("last_lapsed_date")
    activity = _build_dimension_timelines(
        sales.where("order_line_id IS NOT NULL"),
        period,
        "fulfillment_modality",
        [last_order_date],
    )

    def get_modality_timeline(condition: Column) -> Column:
        return F.max(when(condition, col("own_timeline"))).over(
            Window.partitionBy(CUSTOMER)
        )

    is_delivery = col("fulfillment_modality") == HOME_DELIVERY
    other_timeline = when(is_delivery, get_modality_timeline(~is_delivery)).otherwise(
        get_modality_timeline(is_delivery)
    )
    return (
        get_monthly_snapshots(
            activity.withColumn("other_timeline", other_timeline), period, keys
        )
        .where(state_in_month(period, timeline="own_timeline") == CHURNED)
        .select(
            month_date("analysis").alias("analysis_month"),
            CUSTOMER,
            col("fulfillment_modality").alias("lapsed_modality"),
            state_in_month(period, timeline="other_timeline").alias("other_state"),
            "last_lapsed_date",
        )
        .where(col("other_state").isin(*ACTIVE_STATES))
    )


def _build_dimension_timelines(
    sales: DataFrame, period: Period, dimension: str, measures: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate monthly activity per customer and ``dimension`` value, adding each pair's ``own_timeline``."""
    activity = aggregate_monthly_activity(sales, period, [dimension], measures)
    return with_timeline(activity, period, [CUSTOMER, dimension], "own_timeline")


def _build_dimension_and_overall_timelines(
    sales: DataFrame, period: Period, dimension: str
) -> DataFrame:
    return with_timeline(_build_dimension_timelines(sales, period, dimension), period)
