"""Approximate quantiles and frequent items."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, percentile_approx, year

from ebbflow.estimates.merging import lane
from ebbflow.functions.calendar import month_date
from ebbflow.functions.eligibility import PLACEHOLDER_TAX_IDS
from ebbflow.functions.measures import sum_money
from ebbflow.lifecycle.distributions import compute_slice_revenue
from ebbflow.operators.activity import CUSTOMER
from ebbflow.operators.timelines import state_in_month
from ebbflow.period import Period


def estimate_spend_quantiles(
    sales: DataFrame,
    period: Period,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate quantiles of customer spend in the slice per month and state, within a relative ``rank_error``."""
    quantiles = percentile_approx(
        "spend", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    measures = [quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)]
    return (
        compute_slice_revenue(sales, period)
        .groupBy(
            CUSTOMER, "analysis", state_in_month(period).alias("lifecycle_overall")
        )
        .agg(sum_money().alias("spend"))
        .groupBy(month_date("analysis").alias("analysis_month"), "lifecycle_overall")
        .agg(count("*").alias("customers"), *measures)
    )


def find_frequent_tax_ids(
    order_lines: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find tax ids with at least ``min_share`` of a year's rows in one pass, using a frequent-items sketch per year.

    Estimates never undercount, and overcount by at most ``max_error`` of the year's rows. No heavy hitter
    is missed, and no id with a share below ``min_share - max_error`` is reported.
    """
    top_k = math.ceil(1 / (min_share - max_error))
    # The sketch's error is at most 3.5 times the row count divided by the number of counters.
    num_counters = max(math.ceil(3.5 / max_error), top_k)
    return (
        order_lines.dropna(subset=["order_date", CUSTOMER])
        .groupBy(year("order_date").alias("order_year"), lane())
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate({CUSTOMER}, {num_counters}) AS sketch"),
        )
        .groupBy("order_year")
        .agg(
            F.sum("rows").alias("year_rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .withColumn("top", expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select(
            "order_year", inline("top").alias(CUSTOMER, "rows_estimate"), "year_rows"
        )
        .where(expr(f"rows_estimate >= {min_share}BD * year_rows"))
        .withColumn("is_placeholder", col(CUSTOMER).isin(*PLACEHOLDER_TAX_IDS))
    )
