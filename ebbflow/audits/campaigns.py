"""Audit of pre-campaign balance between treatment and control groups, which any lift estimate assumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_add,
    expr,
    isnotnull,
    to_date,
    trunc,
    when,
)

from ebbflow.functions.measures import ratio
from ebbflow.marketing.experiments import CONTROL, TREATED
from ebbflow.operators.activity import CUSTOMER, aggregate_daily_purchases
from ebbflow.operators.joins import as_of_join


def compute_group_balance(
    sales: DataFrame, crm_sends: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Compare treatment and control sizes and recent-buyer shares per quarter, journey and randomization flag.

    ``split_z`` is the z-score of the group sizes against a 50/50 split, and ``recency_z`` is the
    two-proportion z-score of the shares. Magnitudes above 3 are unlikely by chance. ``recency_z`` is null if a
    group is empty or the variance is zero. A purchase is recent if made 1 to ``lookback_days`` days before
    the send. Sends are deduplicated per day, and dropped if any field used here is null.
    """
    assigned = crm_sends.where(
        col("interaction_group").isin(TREATED, CONTROL)
    ).withColumn("day", to_date("sent_at"))
    sends = (
        assigned.select(
            CUSTOMER, "journey", "is_randomized", "interaction_group", "day"
        )
        .dropna()
        .distinct()
    )
    purchases = aggregate_daily_purchases(sales).select(
        CUSTOMER, date_add("order_date", 1).alias("day_after")
    )

    is_recent = isnotnull("day_after").cast("int")
    is_treated = col("interaction_group") == TREATED
    campaigns = (
        as_of_join(sends, purchases, CUSTOMER, "day", "day_after", lookback_days - 1)
        .groupBy(
            trunc("day", "quarter").alias("campaign_quarter"),
            "journey",
            "is_randomized",
        )
        .agg(
            count_if(is_treated).alias("treated"),
            count_if(~is_treated).alias("control"),
            avg(when(is_treated, is_recent)).alias("treated_recent_share"),
            avg(when(~is_treated, is_recent)).alias("control_recent_share"),
            avg(is_recent).alias("share"),
        )
    )
    standard_error = expr(
        "sqrt(share * (1 - share) * (try_divide(1, treated) + try_divide(1, control)))"
    )
    z_scores = {
        "split_z": expr("(treated - control) / sqrt(treated + control)"),
        "recency_z": ratio(
            expr("treated_recent_share - control_recent_share"), standard_error
        ),
    }
    return campaigns.withColumns(z_scores).drop("share")
