"""Sales summary queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.plans.sales import read_sales
from ebbflow.sales import baskets, summaries
from ebbflow.sources.folders import ScratchSpace
from ebbflow.sources.warehouse import read_source


def weekly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly revenue per product type, with prior-week, prior-year and rolling four-week revenue."""
    return summaries.compute_weekly_trend(read_sales(spark, source_dir))


def sales_mix_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers, revenue and units by year, payment, product type, modality and age, with all subtotals."""
    return summaries.build_mix_cube(read_sales(spark, source_dir))


def category_basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return association rules between product categories in the same order, for bundle planning."""
    basket_items = baskets.build_baskets(
        read_sales(spark, source_dir), read_source(spark, source_dir, "order_headers")
    )
    return baskets.mine_association_rules(basket_items, ScratchSpace(spark))
