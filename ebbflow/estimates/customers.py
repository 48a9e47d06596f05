"""Approximate distinct customer counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from ebbflow.estimates.merging import lane
from ebbflow.functions.calendar import analysis_months, month_date, month_number
from ebbflow.operators.activity import CUSTOMER
from ebbflow.period import Period
from ebbflow.sources.folders import ScratchSpace

# 2^14 HyperLogLog registers have a standard error of 0.8 percent.
HLL_BITS = 14

# With 2^16 hashes, an overlap has a standard error of at most 0.4 percent of the union.
THETA_BITS = 16


def write_monthly_sketches(sales: DataFrame, path: str) -> None:
    """Write a HyperLogLog sketch of customers for each month and brand."""
    sketches = (
        sales.groupBy("order_month", "brand", lane())
        .agg(hll_sketch_agg(_customer_sketch_key(), HLL_BITS).alias("customers"))
        .groupBy("order_month", "brand")
        .agg(hll_union_agg("customers").alias("customers"))
    )
    sketches.write.mode("overwrite").parquet(path)


def read_monthly_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored sketches, which can be merged across any range of months and brands."""
    return spark.read.schema(
        "order_month date, brand string, customers binary"
    ).parquet(path)


def estimate_rolling_customers(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct customers in each month's rolling window, per brand and overall."""
    months = analysis_months(period, "month", f"month + {period.window_months - 1}")
    return (
        sketches.withColumn("month", month_number("order_month"))
        .selectExpr(
            "month",
            "customers",
            "stack(2, 'brand', brand, 'all', null) AS (scope, brand)",
        )
        .withColumn("analysis", explode(months))
        .groupBy(month_date("analysis").alias("analysis_month"), "scope", "brand")
        .agg(
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate")
        )
    )


def estimate_store_overlap(
    sales: DataFrame, scratch: ScratchSpace, num_blocks: int = 8
) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of stores.

    The self-join compares store sketches, not customer rows. Stores are hashed into ``num_blocks`` blocks
    and joined on block pairs, so a sketch is shuffled once per block instead of once per paired store.
    """
    store_sketches = scratch.keep(
        sales.where("store IS NOT NULL")
        .groupBy("store", lane())
        .agg(theta_sketch_agg(_customer_sketch_key(), THETA_BITS).alias("sketch"))
        .groupBy("store")
        .agg(theta_union_agg("sketch", THETA_BITS).alias("sketch"))
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return store_sketches.selectExpr(
            f"store AS store_{suffix}",
            f"sketch AS sketch_{suffix}",
            f"theta_sketch_estimate(sketch) AS size_{suffix}",
            f"pmod(hash(store), {num_blocks}) AS block_{suffix}",
            f"explode(sequence(0, {num_blocks - 1})) AS block_{other_suffix}",
        )

    intersection_size = least(
        theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")),
        "size_a",
        "size_b",
    )
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .where("store_a < store_b")
        .withColumn("shared_estimate", intersection_size)
        .selectExpr(
            "store_a",
            "store_b",
            "size_a + size_b - shared_estimate AS union_estimate",
            "shared_estimate",
        )
    )


def _customer_sketch_key() -> Column:
    """Hash the customer's tax id to a number, since sketches ignore empty strings."""
    return xxhash64(CUSTOMER)
