"""Customer profiles and target lists for CRM tools, as of the last day of a period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    bool_or,
    col,
    collect_set,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from ebbflow.functions.attributes import PRODUCT_TYPES
from ebbflow.functions.calendar import (
    date_literal,
    in_period,
    month_date,
    month_number,
    through_period_end,
)
from ebbflow.functions.measures import sum_money
from ebbflow.functions.states import ABSENT, RECURRING
from ebbflow.lifecycle.monthly import current_state, current_states
from ebbflow.operators.activity import CUSTOMER
from ebbflow.operators.ranking import get_top_n_per_group, with_rank
from ebbflow.period import Period
from ebbflow.sources.folders import ScratchSpace

# Ranking expression for each RFM score, signed so that higher is better.
RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def build_customer_snapshot(sales: DataFrame, period: Period) -> DataFrame:
    """Build one row per customer with current state, first and last purchase dates, totals, brands and last store."""
    by_customer = sales.where(through_period_end(period)).groupBy(CUSTOMER)
    profiles = by_customer.agg(
        current_state(period),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        sort_array(collect_set("brand")).alias("brands"),
        _last_store().alias("last_store"),
    )
    # A distinct count shuffles one row per line id, so aggregate it separately from the wide measures.
    totals = by_customer.agg(
        count_distinct("order_line_id").alias("order_line_count"),
        sum_money().alias("revenue"),
    )
    return (
        profiles.join(totals, CUSTOMER)
        .fillna(ABSENT, "lifecycle_overall")
        .select(
            *profiles.columns[:-2],
            "order_line_count",
            "revenue",
            "brands",
            "last_store",
        )
    )


def find_cross_sell_targets(sales: DataFrame, period: Period) -> DataFrame:
    """Return one row per recurring customer and product type they have not bought in the current slice."""
    missing_types = [
        when(~bool_or(col("product_type") == name), name) for name in PRODUCT_TYPES
    ]
    measures = [
        array_compact(array(*missing_types)).alias("missing_types"),
        sum_money().alias("window_revenue"),
        F.max("order_date").alias("last_order_date"),
    ]
    return (
        current_states(sales, period, measures)
        .where(col("lifecycle_overall") == RECURRING)
        .select(
            CUSTOMER,
            explode("missing_types").alias("product_type"),
            "window_revenue",
            "last_order_date",
        )
    )


def build_churn_watchlist(
    sales: DataFrame, period: Period, months_ahead: int = 3, top_n: int = 20
) -> DataFrame:
    """Return each store's ``top_n`` customers by revenue who will churn within ``months_ahead`` unless they buy."""
    at_risk = (
        sales.where(through_period_end(period) & isnotnull("order_line_id"))
        .groupBy(CUSTOMER)
        .agg(
            F.max("order_date").alias("last_order_date"),
            _last_store().alias("store"),
            sum_money().alias("revenue"),
        )
        .withColumn("churns", month_number("last_order_date") + period.window_months)
        .where(col("churns").between(period.last + 1, period.last + months_ahead))
    )
    ranked = get_top_n_per_group(
        at_risk, ["store"], [desc("revenue"), asc(CUSTOMER)], top_n
    )
    churn_month = month_date("churns").alias("churn_month")
    return ranked.select(
        "store", "position", CUSTOMER, "last_order_date", churn_month, "revenue"
    )


def compute_rfm_scores(
    sales: DataFrame, period: Period, scratch: ScratchSpace, num_levels: int = 5
) -> DataFrame:
    """Score customers in the current window from 1 to ``num_levels`` on recency, frequency and monetary value.

    Scores are based on the exact share of customers who rank strictly lower, so ties get the same
    score. Only the score thresholds are computed, which avoids sorting the customer rows.
    """
    customers = scratch.keep(
        sales.where(in_period(period.last_months(period.window_months)))
        .groupBy(CUSTOMER)
        .agg(
            datediff(date_literal(period.end), F.max("order_date")).alias(
                "recency_days"
            ),
            count_distinct("order_line_id").alias("frequency"),
            sum_money().alias("monetary"),
        )
    )
    scores = dict.fromkeys(RFM_METRICS, lit(1))
    for name, score, threshold in sorted(
        _compute_score_thresholds(customers, num_levels).collect()
    ):
        scores[name] = when(expr(RFM_METRICS[name]) >= threshold, score).otherwise(
            scores[name]
        )
    return customers.withColumns(scores)


def _compute_score_thresholds(customers: DataFrame, num_levels: int) -> DataFrame:
    """Return the minimum metric value for each score, with at most ``num_levels`` rows per RFM metric."""
    metrics = [expr(metric_sql).alias(name) for name, metric_sql in RFM_METRICS.items()]
    histogram = (
        customers.unpivot([], metrics, "name", "merit").groupBy("name", "merit").count()
    )
    log_bucket = expr("signum(merit) * floor(100 * log1p(abs(merit)))").cast("long")
    return (
        with_rank(histogram, ["name"], ["merit"], log_bucket, col("count"))
        .groupBy("name", expr(f"1 + {num_levels} * ahead div total").alias("score"))
        .agg(F.min("merit"))
    )


def _last_store() -> Column:
    """Return the store of the latest purchase, breaking same-day ties by the alphabetically last store."""
    return F.max(struct("order_date", "store"))["store"]
