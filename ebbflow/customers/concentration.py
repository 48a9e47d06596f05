"""Revenue concentration among the highest-spending customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, year

from ebbflow.functions.measures import sum_money, ratio, share_of_group
from ebbflow.operators.activity import CUSTOMER
from ebbflow.operators.joins import lookup_join
from ebbflow.operators.ranking import with_preceding_sum
from ebbflow.sources.folders import ScratchSpace


def compute_revenue_tiers(
    sales: DataFrame, scratch: ScratchSpace, tiers: int = 20
) -> DataFrame:
    """Bucket each year's buyers into equal-sized ``tiers`` by descending spend, with revenue and shares per tier.

    Ties are broken by tax id, so customers with equal spend may fall into different tiers. Ranks are
    exact, without sorting a whole year in one task. Refunds are included, so the cumulative share can
    exceed 1 before the last tier.
    """
    annual_spend = scratch.keep(
        sales.groupBy(year("order_date").alias("order_year"), CUSTOMER).agg(
            sum_money().alias("revenue")
        )
    )
    with_sort_key = annual_spend.withColumn("falling", -col("revenue"))
    ranked = with_preceding_sum(
        with_sort_key, ["order_year"], ["falling", CUSTOMER], lit(1), scratch
    )
    buyer_counts = annual_spend.groupBy("order_year").agg(count("*").alias("buyers"))

    by_year = Window.partitionBy("order_year")
    running_share = ratio(
        F.sum("revenue").over(by_year.orderBy("tier")), F.sum("revenue").over(by_year)
    )
    return (
        lookup_join(ranked, buyer_counts, ["order_year"], "inner")
        .groupBy(
            "order_year", expr(f"int({tiers} * ahead DIV buyers) + 1").alias("tier")
        )
        .agg(
            count("*").alias("customers"),
            F.min("revenue").alias("lowest_spend"),
            sum_money().alias("revenue"),
        )
        .withColumns(
            {
                "revenue_share": share_of_group("revenue", ["order_year"]),
                "running_share": running_share,
            }
        )
    )
