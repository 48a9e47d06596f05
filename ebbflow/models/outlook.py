"""Repeat purchase and spend forecasts for active customers.

Models are trained on earlier snapshots whose labels are complete by the prediction cutoff, which prevents
data leakage. Any rows after the cutoff are used only to report actual outcomes for comparison.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    lit,
    when,
)

from ebbflow.functions.calendar import month_date
from ebbflow.functions.measures import sum_money
from ebbflow.models import regression
from ebbflow.operators.activity import CUSTOMER, aggregate_daily_purchases
from ebbflow.period import to_month_index
from ebbflow.sources.folders import ScratchSpace

# Lookback window, in months, for identifying active customers and computing their features.
ACTIVE_MONTHS = 24

FEATURE_EXPRESSIONS = (
    "log1p(recency_days)",
    "recency_days / 365",
    "log1p(tenure_days)",
    "days_24 = 1",
    *(f"log1p(days_{months})" for months in (3, 6, 12, ACTIVE_MONTHS)),
)


class CustomerForecast:
    """Forecasts for customers who are active at the end of the ``cutoff`` month."""

    def __init__(
        self,
        sales: DataFrame,
        cutoff: date,
        scratch: ScratchSpace,
        horizon_months: int = 6,
        num_training_cutoffs: int = 2,
    ):
        cutoff_month = to_month_index(cutoff)
        cutoffs = [
            cutoff_month - horizon_months * i for i in range(num_training_cutoffs + 1)
        ]
        snapshots = scratch.keep(
            _build_feature_snapshots(sales, cutoffs, horizon_months)
        )
        self._examples = snapshots.where(col("cutoff") < cutoff_month)
        self._customers = snapshots.where(col("cutoff") == cutoff_month)

    def repeat_purchase(self) -> DataFrame:
        """Predict each customer's purchase ``probability`` over the forecast horizon, with the ``bought`` label."""
        probability = regression.fit(
            self._examples, "bought", FEATURE_EXPRESSIONS, "binomial"
        )
        return self._customers.select(
            CUSTOMER, probability.alias("probability"), "bought"
        )

    def future_spend(self) -> DataFrame:
        """Return each customer's ``predicted_revenue`` and ``actual_revenue`` over the forecast horizon.

        The label is future spend divided by a baseline of past spend plus a typical purchase. This weights
        customers equally, whereas squared error on raw amounts would be dominated by the largest account.
        """
        (typical_purchase,) = self._examples.selectExpr(
            "round(exp(avg(log1p(spend / days_24))), 2)"
        ).first()
        baseline = f"(spend + {typical_purchase or 1}D)"
        spend_ratio = f"greatest(actual_revenue, 0) / {baseline}"
        prediction = regression.fit(
            self._examples,
            spend_ratio,
            [*FEATURE_EXPRESSIONS, f"ln{baseline}"],
            "poisson",
        ) * expr(baseline)
        return self._customers.select(
            CUSTOMER, prediction.alias("predicted_revenue"), "actual_revenue"
        )


def _build_feature_snapshots(
    sales: DataFrame, cutoffs: list[int], horizon_months: int
) -> DataFrame:
    """Build point-in-time features and outcome labels for the customers active at each ``cutoff`` month index."""
    months_ago = col("cutoff") - col("month")
    past_order_date = when(months_ago >= 0, col("order_date"))
    cutoff_date = last_day(month_date("cutoff"))
    return (
        aggregate_daily_purchases(sales, [sum_money().alias("revenue")], ["month"])
        .withColumn("cutoff", explode(lit(cutoffs)))
        .where(months_ago.between(-horizon_months, ACTIVE_MONTHS - 1))
        .groupBy(CUSTOMER, "cutoff")
        .agg(
            datediff(cutoff_date, F.max(past_order_date)).alias("recency_days"),
            datediff(cutoff_date, F.min(past_order_date)).alias("tenure_days"),
            *(
                count_if(months_ago.between(0, months - 1)).alias(f"days_{months}")
                for months in (3, 6, 12, ACTIVE_MONTHS)
            ),
            greatest(
                sum_money(when(months_ago >= 0, col("revenue"))).cast("double"), lit(0)
            ).alias("spend"),
            bool_or(months_ago < 0).alias("bought"),
            sum_money(when(months_ago < 0, col("revenue"))).alias("actual_revenue"),
        )
        .where("recency_days IS NOT NULL")
    )
