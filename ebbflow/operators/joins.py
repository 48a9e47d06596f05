"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    expr,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from ebbflow.operators.placement import SALT, PARTITION_KEY, get_repartition_keys
from ebbflow.operators.salting import ROWS_PER_TASK, Salts, hot_keys

# These joins drop null-key rows, so such rows can be filtered out instead of shuffled to one partition.
_MATCH_ONLY_JOIN_TYPES = ("inner", "semi", "left_semi")

# A colocated join compares each row with all lookup rows for its partition key, so their number must be small.
_MAX_COLOCATED_COMPARISONS = 1000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    scatter_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on same-named keys in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle. A table that was just aggregated by the join keys would reuse its partitioning, sending
    all rows of the hot key to one task. Null-safe equality partitions on different expressions than
    the aggregation did, which forces a shuffle on each side. Spark still broadcasts a side that is
    small enough.

    Spark detects skew by compressed size, and exact duplicates compress to almost nothing, so
    aggregate duplicate rows before joining.

    Null-key rows that cannot match but are retained by the join are distributed by a hash of the
    ``scatter_by`` columns. Without ``scatter_by``, null is partitioned like any other key.

    Input that ``repartition_by_keys`` partitioned by some or all of the keys has no hot key and is not reshuffled.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    colocated_condition = _colocated_join_condition(df, key_aliases, nulls_match)
    if colocated_condition is not None:
        condition, scatter_by = colocated_condition, ()
    if not nulls_match:
        lookup_df = lookup_df.where(_all_not_null(keys))
        if how in _MATCH_ONLY_JOIN_TYPES:
            df = df.where(_all_not_null(keys))
        elif scatter_by:
            # The lookup side's salt is always 0, but Spark would not partition on a comparison with a literal.
            salt = when(_all_not_null(keys), 0).otherwise(F.hash(*scatter_by))
            condition &= salt == when(_all_not_null(key_aliases.values()), 0)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``. If the keys are materialized and small, Spark filters before any shuffle."""
    return lookup_join(df, keys_df, keys_df.columns, "semi")


def with_totals(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add named aggregates over all rows of the same key; null for rows with a null key."""
    if get_repartition_keys(df) != list(keys):
        return lookup_join(
            df,
            df.groupBy(*keys).agg(
                *(total.alias(name) for name, total in totals.items())
            ),
            keys,
        )
    window = Window.partitionBy(PARTITION_KEY)
    return df.withColumns(
        {
            name: when(_all_not_null(keys), total.over(window))
            for name, total in totals.items()
        }
    )


def fan_out_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    scatter_by: Sequence[str] = (),
) -> DataFrame:
    """Run a left :func:`lookup_join` against a table that may have any number of rows per key.

    Spark cannot split the right side of a left join, so its keys are counted first and the hot ones salted.
    """
    if partition_keys := get_repartition_keys(df):
        if (
            set(partition_keys) <= set(keys)
            and hot_keys(
                lookup_df,
                partition_keys,
                min(rows_per_task, _MAX_COLOCATED_COMPARISONS),
            ).isEmpty()
        ):
            return lookup_join(df, lookup_df, keys)
        df = df.drop(PARTITION_KEY)
    salts = Salts(hot_keys(lookup_df, keys, rows_per_task))
    if not salts.needed:
        return lookup_join(df, lookup_df, keys, scatter_by=scatter_by)
    row_hash = F.hash(*lookup_df.columns, spark_partition_id())
    salted = lookup_df.withColumns(
        {"_salt": salts.one(row_hash), "_matched": lit(True)}
    )
    joined = lookup_join(
        df.withColumn("_salt", salts.every()),
        salted,
        [*keys, "_salt"],
        scatter_by=scatter_by,
    )
    # A hot key always has matches, but not for every salt, so drop its unmatched replicas.
    return joined.where(col("_matched") | ~salts.is_hot).drop("_salt", "_matched")


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_date_col: str,
    event_date_col: str,
    max_days: int,
) -> DataFrame:
    """Join each row to its key's latest event on the row's date or up to ``max_days`` days earlier.

    ``events`` must have at most one row per key and date. An event is valid until the next one or
    until it expires. Both sides are bucketed by date and joined on key and bucket, so a row is
    compared with events from at most two buckets, regardless of the length of its key's history.
    """
    bucket_days = max_days + 1
    next_date = lead(event_date_col).over(
        Window.partitionBy(key).orderBy(event_date_col)
    )

    def build_bucket_sql(date_col: str) -> str:
        return f"floor(unix_date({date_col}) / {bucket_days})"

    intervals = (
        events.where(col(key).isNotNull())
        .withColumn(
            "_until", least(date_add(event_date_col, max_days), date_sub(next_date, 1))
        )
        .withColumn(
            "_block",
            expr(
                f"explode(sequence({build_bucket_sql(event_date_col)}, {build_bucket_sql('_until')}))"
            ),
        )
        .withColumnRenamed(key, "_key")
    )
    condition = expr(
        f"{key} = _key AND {build_bucket_sql(row_date_col)} = _block AND {row_date_col} BETWEEN {event_date_col} AND _until"
    )
    return df.join(intervals, condition, "left").drop("_key", "_block", "_until")


def _colocated_join_condition(
    df: DataFrame, key_aliases: Mapping[str, str], nulls_match: bool
) -> Column | None:
    """Build a condition that equates the keys with their aliases without reshuffling ``df``; None if not possible."""
    partition_keys = get_repartition_keys(df)
    is_salted = bool(partition_keys) and SALT in df.schema[PARTITION_KEY].dataType.names
    if (
        not partition_keys
        or not key_aliases.keys() >= set(partition_keys)
        or (is_salted and nulls_match)
    ):
        return None
    fields = [col(key_aliases[key]).alias(key) for key in partition_keys] + [
        lit(0).alias(SALT)
    ] * is_salted
    condition = col(PARTITION_KEY) == struct(*fields)
    if extra_keys := [key for key in key_aliases if key not in partition_keys]:
        # Use BETWEEN because another equality predicate would trigger a reshuffle.
        lookup_struct = struct(
            *(col(key_aliases[key]).alias(key) for key in extra_keys)
        )
        condition &= struct(*extra_keys).between(lookup_struct, lookup_struct)
    return condition


def _all_not_null(columns: Iterable[str]) -> Column:
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
