"""Monthly customer lifecycle states and their underlying purchase counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, last_day, when

from ebbflow.functions.calendar import (
    analysis_months,
    in_slice,
    month_date,
    month_number,
)
from ebbflow.functions.measures import sum_integers
from ebbflow.functions.states import ABSENT, slice_conditions, state_agg
from ebbflow.operators.activity import (
    CUSTOMER,
    is_latest,
    aggregate_monthly_activity,
    months_in_slice,
    with_next_month,
)
from ebbflow.operators.rolling_counts import compute_rolling_counts
from ebbflow.period import Period
from ebbflow.plans.labels import DIMENSIONS

TOTAL_COLUMNS = ("total_hist", "total_roll", "total_curr")


def build_analysis_calendar(sales: DataFrame, period: Period) -> DataFrame:
    """Return each analysis month with its slice bounds, row count per slice segment and total customer count."""
    activity = with_next_month(
        aggregate_monthly_activity(sales, period, measures=[F.count("*").alias("rows")])
    )
    volumes = (
        activity.groupBy("month", "next_month")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("customers"))
        .withColumn("analysis", explode(months_in_slice(period)))
    )
    month_spine = sales.sparkSession.range(
        period.first, period.last + 1, 1, 1
    ).selectExpr("int(id) AS analysis")
    rows_per_segment = {
        f"{segment}_rows": sum_integers(when(expr(condition), col("rows")))
        for segment, condition in slice_conditions("analysis - month", period).items()
    }
    counts = rows_per_segment | {
        "customers": sum_integers(when(is_latest(), col("customers")))
    }
    return (
        volumes.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("analysis")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(
            month_date("analysis").alias("month_start"),
            last_day(month_date("analysis")).alias("month_end"),
            month_date(f"analysis - {period.window_months - 1}").alias(
                f"window_start_{period.window_months}m"
            ),
            month_date(
                f"greatest(analysis - {period.reach}, {period.slice_first})"
            ).alias("slice_start"),
            *counts,
        )
    )


def overall_states(sales: DataFrame, period: Period) -> DataFrame:
    """Return each customer's purchase counts, state, and first and last order dates for each month's slice."""
    return compute_rolling_counts(sales, period, [CUSTOMER]).selectExpr(
        "analysis_month",
        CUSTOMER,
        *TOTAL_COLUMNS,
        "state AS lifecycle_overall",
        "first_order_date",
        "last_order_date",
    )


def compute_dimension_states(sales: DataFrame, period: Period) -> DataFrame:
    """Compute each customer's monthly counts and state for each brand, payment method, product type and modality."""
    counts = compute_rolling_counts(sales, period, [CUSTOMER], DIMENSIONS)
    return counts.select(
        "analysis_month",
        CUSTOMER,
        "dimension",
        "dimension_value",
        *TOTAL_COLUMNS,
        "state",
    )


def current_state(period: Period) -> Column:
    """Aggregate a customer's sales into ``lifecycle_overall`` for the period's last month, or null if no state applies."""
    return state_agg(f"{period.last} - month", period).alias("lifecycle_overall")


def current_states(
    sales: DataFrame, period: Period, measures: Sequence[Column] = ()
) -> DataFrame:
    """Return customers with a state in the period's last month, aggregating ``measures`` over that month's slice."""
    return (
        sales.where(in_slice(period.last_months(1)))
        .groupBy(CUSTOMER)
        .agg(current_state(period), *measures)
    )


def find_restated_states(sales: DataFrame, period: Period) -> DataFrame:
    """Find states that late-arriving data has changed since they were published at month end.

    Only months between a customer's earliest late row and the arrival of their last one are compared.
    """
    known_from = greatest("month", month_number("loaded_at"))
    activity = aggregate_monthly_activity(
        sales.withColumn("known_from", known_from), period, ["known_from"]
    )
    is_late = col("known_from") > col("month")
    customer_window = Window.partitionBy(CUSTOMER)
    affected_activity = activity.withColumns(
        {
            "doubt_from": F.min(when(is_late, col("month"))).over(customer_window),
            "doubt_to": F.max(when(is_late, col("known_from") - 1)).over(
                customer_window
            ),
        }
    ).where("doubt_from IS NOT NULL")
    affected_months = analysis_months(
        period,
        "greatest(month, doubt_from)",
        f"least(month + {period.reach}, doubt_to)",
    )
    state_expr = partial(state_agg, "analysis - month", period, "min_id", "max_id")
    return (
        affected_activity.withColumn("analysis", explode(affected_months))
        .groupBy(month_date("analysis").alias("analysis_month"), CUSTOMER)
        .agg(
            state_expr(where="known_from <= analysis").alias("published_state"),
            state_expr().alias("final_state"),
        )
        .fillna(ABSENT, ["published_state", "final_state"])
        .where("published_state != final_state")
    )
