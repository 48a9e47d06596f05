"""Deduplication, top-N and ranking operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from ebbflow.operators.joins import lookup_join
from ebbflow.sources.folders import ScratchSpace


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic. This is implemented as an
    aggregation, so each task shuffles only one row per key.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark also applies the limit on the map side, so each task shuffles at most ``n`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    weight: Column,
) -> DataFrame:
    """Add the total weight of the group's preceding rows (``ahead``) and of all its rows (``total``).

    ``bucket`` splits the sort order into a limited number of ranges and must be non-decreasing along it. Rows
    are ranked within their bucket, and only bucket totals are accumulated per group, so no task processes
    a whole group. ``order_by`` must be unique within a group. If ``group_by`` is empty, all rows form one group.
    """
    bucketed = df.withColumns({"_band": bucket, "_weight": weight})
    group_window = Window.partitionBy(*group_by)
    bucket_offsets = (
        bucketed.groupBy(*group_by, "_band")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *group_by,
            "_band",
            (
                F.sum("_weight").over(group_window.orderBy("_band")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    rank_in_bucket = F.sum("_weight").over(
        Window.partitionBy(*group_by, "_band").orderBy(*order_by)
    ) - col("_weight")
    return (
        lookup_join(
            bucketed.withColumn("ahead", rank_in_bucket),
            bucket_offsets,
            [*group_by, "_band"],
            "inner",
            nulls_match=True,
        )
        .withColumn("ahead", col("ahead") + col("_offset"))
        .drop("_band", "_weight", "_offset")
    )


def with_preceding_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``ahead`` as in :func:`with_rank`, using range partitioning for a sort order without natural buckets."""
    range_partitioned = scratch.keep(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    return with_rank(range_partitioned, group_by, order_by, col("_range"), weight).drop(
        "_range", "total"
    )


def with_rank_by(df: DataFrame, sort_key: Column, keys: Sequence[str]) -> DataFrame:
    """Apply :func:`with_rank` to all rows by ascending ``sort_key``, a low-cardinality integer.

    Many rows may tie. A hash of their unique ``keys`` breaks ties and distributes them across buckets.
    """
    hashed = df.withColumns({"_level": sort_key, "_lot": xxhash64(*keys)})
    bucket = col("_level") * 256 + shiftright("_lot", 56)
    return with_rank(hashed, [], ["_lot", *keys], bucket, lit(1)).drop("_level", "_lot")
