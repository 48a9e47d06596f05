"""Size partitions by row count, and repartition once for all steps that share a key.

Spark sizes tasks by compressed input bytes. That is a poor estimate of memory use for a task that
explodes its rows over many months or sorts them several times, so such steps use row counts instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, when, xxhash64

from ebbflow.functions.measures import sum_integers

ROWS_PER_TASK = 250_000
COPIES_PER_TASK = 3_000_000
HOT_KEY_ROWS = 1_000_000

# The struct column that repartition_by_keys partitions by, and its salt field for distributing null-key rows.
PARTITION_KEY = "_place"
SALT = "_lot"

_BUCKETS = 4096


def estimate_num_partitions(df: DataFrame, fan_out: int = 1) -> int:
    """Count ``df`` eagerly and return the partition count for a step that holds up to ``fan_out`` copies of each row."""
    return _num_partitions_for_count(df, df.count(), fan_out)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], scatter_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition by ``keys`` so that later aggregations and lookup joins on those keys avoid a shuffle.

    Aggregations must also group by :func:`get_partition_columns`. Null-key rows are salted by the
    ``scatter_by`` columns, if any. Keys are counted eagerly. If one has too many rows for a task,
    ``df`` is returned unchanged, and each later step does its own skew-aware shuffle.
    """
    salt = when(
        expr(" OR ".join(f"{key} IS NULL" for key in keys)), F.hash(*keys, *scatter_by)
    ).otherwise(0)
    keyed_df = df.withColumn(
        PARTITION_KEY, struct(*keys, salt.alias(SALT)) if scatter_by else struct(*keys)
    ).drop(*keys)
    bucket_counts = keyed_df.groupBy(
        pmod(xxhash64(PARTITION_KEY), lit(_BUCKETS))
    ).count()
    row_count, max_bucket_rows = bucket_counts.agg(
        sum_integers("count"), F.max("count")
    ).first()
    if row_count and max_bucket_rows - row_count / _BUCKETS > HOT_KEY_ROWS:
        return df
    return keyed_df.repartition(
        _num_partitions_for_count(df, row_count), PARTITION_KEY
    ).withColumns({key: col(PARTITION_KEY)[key] for key in keys})


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return a list with the partition column added by :func:`repartition_by_keys`; empty if it is absent."""
    return [PARTITION_KEY] if PARTITION_KEY in df.columns else []


def get_repartition_keys(df: DataFrame) -> list[str]:
    """Return the keys that :func:`repartition_by_keys` partitioned ``df`` by; empty if it did not."""
    return [
        name
        for partition_col in get_partition_columns(df)
        for name in df.schema[partition_col].dataType.names
        if name != SALT
    ]


def _num_partitions_for_count(df: DataFrame, row_count: int, fan_out: int = 1) -> int:
    num_partitions = math.ceil(
        max(row_count / ROWS_PER_TASK, row_count * fan_out / COPIES_PER_TASK)
    )
    return max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
