"""Entry points for approximate queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.estimates import customers, distributions
from ebbflow.period import REPORTING_PERIOD, Period
from ebbflow.plans.sales import read_sales
from ebbflow.sources.folders import ScratchSpace, new_temp_path
from ebbflow.sources.warehouse import read_source


def approx_rolling_customers(
    spark: SparkSession,
    source_dir: str,
    period: Period = REPORTING_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct customers over the rolling window, per brand and overall, from stored monthly sketches."""
    path = f"{output_dir or new_temp_path(spark, 'sketches')}/customer_sketches"
    customers.write_monthly_sketches(read_sales(spark, source_dir), path)
    return customers.estimate_rolling_customers(
        customers.read_monthly_sketches(spark, path), period
    )


def approx_store_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate shared customers for each pair of stores, to identify overlapping customer bases."""
    return customers.estimate_store_overlap(
        read_sales(spark, source_dir), ScratchSpace(spark)
    )


def approx_spend_quantiles(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate the median and upper quantiles of customers' window spend per month and state."""
    return distributions.estimate_spend_quantiles(read_sales(spark, source_dir), period)


def approx_heavy_tax_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find tax ids with an outsized share of a year's order lines, such as house accounts and placeholders."""
    return distributions.find_frequent_tax_ids(
        read_source(spark, source_dir, "order_lines")
    )
