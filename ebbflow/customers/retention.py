"""Customer retention and repeat purchase reports.

Every report first aggregates to one row per customer and day or month. Window functions then run over
those rows or over histograms, so window partition sizes are bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    first,
    isnull,
    lag,
    lead,
    lit,
    product,
    row_number,
    struct,
    when,
)

from ebbflow.functions.calendar import month_date, month_number, through_period_end
from ebbflow.functions.measures import (
    to_money,
    sum_money,
    ratio,
    share_of_group,
    sum_integers,
)
from ebbflow.functions.states import CHURNED
from ebbflow.operators.activity import (
    CUSTOMER,
    get_monthly_snapshots,
    aggregate_monthly_activity,
    aggregate_daily_purchases,
)
from ebbflow.operators.timelines import state_in_month, with_timeline
from ebbflow.period import Period


def compute_cohort_retention(sales: DataFrame, period: Period) -> DataFrame:
    """Compute active customers and cumulative revenue per first-purchase cohort and month since acquisition."""
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    active_months = (
        sales.where(through_period_end(period))
        .groupBy(CUSTOMER, "month")
        .agg(sum_money().alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy(CUSTOMER)))
        .where(col("cohort") >= period.first)
        .groupBy("cohort", "month")
        .agg(count("*").alias("buyers"), sum_money().alias("revenue"))
        .withColumns(
            {
                "cohort_size": first("buyers").over(cohort_window),
                "cumulative_revenue": to_money(F.sum("revenue").over(cohort_window)),
                "next_month": lead("month", 1, period.last + 1).over(cohort_window),
            }
        )
    )
    all_months = active_months.withColumn(
        "analysis", expr("explode(sequence(month, next_month - 1))")
    )
    return all_months.withColumn(
        "active_customers", expr("if(analysis = month, buyers, 0)")
    ).select(
        month_date("cohort").alias("cohort_month"),
        expr("analysis - cohort AS months_since"),
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
        "cumulative_revenue",
        ratio("cumulative_revenue", "cohort_size").alias("revenue_per_customer"),
    )


def compute_revenue_bridge(sales: DataFrame, period: Period) -> DataFrame:
    """Break down the year-over-year revenue change by customer ``movement``.

    Years are counted back from the period's last month and labelled by their own last month. Both
    years must fall within the period. A customer with lines in only one of them is new, returned or lost.
    """
    year_end = expr(
        f"int({period.last} - ({period.last} - month) div 12 * 12) AS year_end"
    )
    customer_years = (
        sales.where(through_period_end(period))
        .groupBy(CUSTOMER, year_end)
        .agg(sum_money().alias("spent"))
        .withColumn("first_year", F.min("year_end").over(Window.partitionBy(CUSTOMER)))
        .selectExpr(
            "*",
            "stack(2, year_end, null, spent, year_end + 12, spent, null) AS (analysis, earlier, later)",
        )
        .where(col("analysis").between(period.first + 23, period.last))
        .groupBy(CUSTOMER, "first_year", "analysis")
        .agg(F.max("earlier").alias("earlier"), F.max("later").alias("later"))
    )
    movement = (
        when(expr("analysis = first_year"), "new")
        .when(isnull("earlier"), "returned")
        .when(isnull("later"), "lost")
        .when(expr("later > earlier"), "expanded")
        .when(expr("later < earlier"), "contracted")
        .otherwise("steady")
    )
    return (
        customer_years.groupBy(
            month_date("analysis").alias("analysis_month"), movement.alias("movement")
        )
        .agg(
            count("*").alias("customers"),
            sum_money("earlier").alias("previous_revenue"),
            sum_money("later").alias("revenue"),
        )
        .withColumn(
            "revenue_change", to_money(col("revenue") - col("previous_revenue"))
        )
    )


def profile_churned_customers(sales: DataFrame, period: Period) -> DataFrame:
    """Split each month's churned customers into one-time and repeat buyers, with past revenue and reactivations."""
    measures = [
        count_distinct("order_date").alias("days"),
        sum_money().alias("revenue"),
    ]
    activity = aggregate_monthly_activity(
        sales, replace(period, history_months=None), measures=measures
    )
    cumulative_window = Window.partitionBy(CUSTOMER).orderBy("month")
    histories = with_timeline(activity, period).withColumns(
        {
            "buyer_kind": when(
                F.sum("days").over(cumulative_window) == 1, "one_time"
            ).otherwise("repeat"),
            "past_revenue": F.sum("revenue").over(cumulative_window),
        }
    )
    return (
        get_monthly_snapshots(histories, period)
        .where(state_in_month(period) == CHURNED)
        .groupBy(month_date("analysis").alias("analysis_month"), "buyer_kind")
        .agg(
            count("*").alias("customers"),
            sum_money("past_revenue").alias("past_revenue"),
            count("next_month").alias("returned_customers"),
        )
    )


def count_brand_transitions(sales: DataFrame) -> DataFrame:
    """Count customers by their top brand (by revenue) in one active month and in their next active month."""
    top_brand = F.min(struct(-col("revenue"), "brand"))["brand"]
    return (
        sales.where("brand IS NOT NULL")
        .groupBy(CUSTOMER, "order_month", "brand")
        .agg(sum_money().alias("revenue"))
        .repartition(CUSTOMER)
        .groupBy(CUSTOMER, "order_month")
        .agg(top_brand.alias("to_brand"))
        .withColumn(
            "from_brand",
            lag("to_brand").over(Window.partitionBy(CUSTOMER).orderBy("order_month")),
        )
        .where("from_brand IS NOT NULL")
        .groupBy("order_month", "from_brand", "to_brand")
        .agg(count("*").alias("customers"))
        .withColumn("share", share_of_group("customers", ["order_month", "from_brand"]))
    )


def compute_purchase_gaps(
    sales: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    long_gap_days: int = 730,
) -> DataFrame:
    """Compute the mean and exact percentiles of the days between a customer's purchases, per product type."""
    previous_date = lag("order_date").over(
        Window.partitionBy(CUSTOMER, "product_type").orderBy("order_date")
    )
    type_window = Window.partitionBy("product_type")
    histogram = (
        aggregate_daily_purchases(sales, details=["product_type"])
        .select("product_type", datediff("order_date", previous_date).alias("days"))
        .where("days IS NOT NULL")
        .groupBy("product_type", "days")
        .agg(count("*").alias("gaps"))
        .withColumns(
            {
                "up_to": F.sum("gaps").over(type_window.orderBy("days")),
                "total": F.sum("gaps").over(type_window),
            }
        )
    )
    long_gap_count = sum_integers(when(col("days") > long_gap_days, col("gaps")))
    return histogram.groupBy("product_type").agg(
        F.sum("gaps").alias("gaps"),
        ratio(expr("sum(days * gaps)"), F.sum("gaps")).alias("mean_days"),
        *(
            expr(f"min(days) FILTER (WHERE 100 * up_to >= {p} * total) AS p{p}_days")
            for p in percentiles
        ),
        ratio(long_gap_count, F.sum("gaps")).alias(f"over_{long_gap_days}_share"),
    )


def compute_second_purchase_survival(sales: DataFrame, period: Period) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of months to second purchase, per first brand.

    Customers without a second purchase are censored at the period's end.
    """
    customer_window = Window.partitionBy(CUSTOMER).orderBy("order_date")
    first_purchases = (
        aggregate_daily_purchases(
            sales.where(through_period_end(period)),
            [F.min("brand").alias("first_brand")],
        )
        .withColumns(
            {
                "next_date": lead("order_date").over(customer_window),
                "visit": row_number().over(customer_window),
            }
        )
        .where("visit = 1")
    )
    duration_months = coalesce(
        month_number("next_date"), lit(period.last)
    ) - month_number("order_date")
    duration_window = Window.partitionBy("first_brand").orderBy("months")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        first_purchases.groupBy("first_brand", duration_months.alias("months"))
        .agg(
            count("next_date").alias("repeats"),
            count_if(isnull("next_date")).alias("censored"),
        )
        .withColumn("at_risk", expr("sum(repeats + censored)").over(at_risk_window))
        .withColumn(
            "survival", product(1 - ratio("repeats", "at_risk")).over(duration_window)
        )
        .select("first_brand", "months", "at_risk", "repeats", "censored", "survival")
    )
