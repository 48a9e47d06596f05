"""Revenue, retention and conversion by marketing channel, plus attribution coverage."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    min_by,
    trunc,
    year,
)

from ebbflow.functions.measures import sum_money, ratio
from ebbflow.operators.activity import CUSTOMER, aggregate_daily_purchases
from ebbflow.operators.joins import as_of_join, lookup_join
from ebbflow.period import HISTORY_START
from ebbflow.plans.attribution import (
    TOUCH_KEY,
    digital_orders,
    last_touches,
    reported_channel,
    with_attribution,
    with_same_day_touch,
)


def compute_campaign_revenue(sales: DataFrame, latest_orders: DataFrame) -> DataFrame:
    """Aggregate order lines, customers, first-time customers and revenue by month, origin, channel and campaign."""
    first_purchases = sales.groupBy(CUSTOMER).agg(
        F.min("order_date").alias("order_date"), lit(True).alias("is_first_day")
    )
    order_lines = sales.groupBy(
        CUSTOMER, "order_line_id", "order_date", "order_month"
    ).agg(sum_money().alias("revenue"))
    return (
        with_attribution(
            lookup_join(order_lines, first_purchases, [CUSTOMER, "order_date"]),
            latest_orders,
        )
        .groupBy("order_month", "order_origin", "channel_group", "campaign_non_direct")
        .agg(
            count_distinct("order_line_id").alias("line_count"),
            count_distinct(CUSTOMER).alias("customers"),
            expr(
                f"count(DISTINCT {CUSTOMER}) FILTER (WHERE is_first_day) AS first_time_customers"
            ),
            sum_money().alias("revenue"),
        )
    )


def compute_acquisition_retention(
    sales: DataFrame, latest_orders: DataFrame, as_of: date, days: int = 365
) -> DataFrame:
    """Aggregate new customers, repeat buyers and revenue within ``days`` by first-purchase year, origin and channel.

    Only customers with a complete observation window by ``as_of`` are included.
    """
    measures = [
        F.min("order_line_id").alias("order_line_id"),
        sum_money().alias("revenue"),
    ]
    customers = (
        aggregate_daily_purchases(sales, measures)
        .withColumn(
            "first_date", F.min("order_date").over(Window.partitionBy(CUSTOMER))
        )
        .where(
            (col("first_date") <= as_of - timedelta(days))
            & (datediff("order_date", "first_date") <= days)
        )
        .groupBy(CUSTOMER, year("first_date").alias("first_year"))
        .agg(
            min_by("order_line_id", "order_date").alias("order_line_id"),
            (count("*") > 1).alias("repeated"),
            sum_money().alias("revenue"),
        )
    )
    return (
        with_attribution(customers, latest_orders, scatter_by=[CUSTOMER])
        .groupBy("first_year", "order_origin", "channel_group")
        .agg(
            count("*").alias("customers"),
            count_if("repeated").alias("repeat_customers"),
            ratio(count_if("repeated"), count("*")).alias("repeat_rate"),
            sum_money().alias(f"revenue_{days}"),
        )
    )


def compute_attribution_coverage(
    order_headers: DataFrame, web_sessions: DataFrame
) -> DataFrame:
    """Count monthly digital orders with no same-day session, a session without a channel, or an identified channel."""
    return (
        with_same_day_touch(
            digital_orders(order_headers).distinct(), last_touches(web_sessions)
        )
        .groupBy(trunc("order_date", "month").alias("order_month"))
        .agg(
            count("*").alias("digital_orders"),
            expr("count_if(NOT has_touch) AS no_session"),
            expr("count_if(has_touch AND channel_group IS NULL) AS no_channel"),
            count("channel_group").alias("identified"),
        )
        .withColumn("identified_share", ratio("identified", "digital_orders"))
    )


def attribute_with_lookback(
    order_headers: DataFrame, web_sessions: DataFrame, days: int = 30
) -> DataFrame:
    """Attribute each digital order to the customer's latest known channel that day or in the preceding ``days``."""
    touches = last_touches(
        web_sessions.where("channel_group IS NOT NULL"), HISTORY_START - timedelta(days)
    )
    orders = digital_orders(order_headers).distinct()
    attributed = as_of_join(
        orders,
        touches.withColumnRenamed("user_id", "customer_id"),
        "customer_id",
        "order_date",
        "attribution_date",
        days,
    )
    return attributed.select(
        *orders.columns,
        reported_channel().alias("channel_group"),
        "campaign_non_direct",
        datediff("order_date", "attribution_date").alias("days_before"),
    )


def compute_session_conversion(
    order_headers: DataFrame, web_sessions: DataFrame
) -> DataFrame:
    """Compute the share of signed-in users' visit days with a digital order, by month and last-touch channel."""
    order_days = digital_orders(order_headers).selectExpr(
        "customer_id AS user_id", "order_date AS attribution_date", "true AS converted"
    )
    return (
        lookup_join(last_touches(web_sessions), order_days.distinct(), TOUCH_KEY)
        .groupBy(
            trunc("attribution_date", "month").alias("visit_month"),
            reported_channel().alias("channel_group"),
        )
        .agg(count("*").alias("visit_days"), count("converted").alias("converted_days"))
        .withColumn("conversion_rate", ratio("converted_days", "visit_days"))
    )
