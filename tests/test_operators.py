"""Tests for the generic operators on edge cases and skewed keys."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, spark_partition_id

from ebbflow.operators.components import find_linked_groups
from ebbflow.operators.joins import as_of_join, fan_out_join, lookup_join
from ebbflow.operators.ranking import get_latest_per_key, get_top_n_per_group, with_rank
from ebbflow.sources.folders import ScratchSpace
from tests.comparing import to_multiset


def test_latest_per_key_ranks_nulls_lowest_and_keeps_whole_rows(spark):
    rows = [
        ("a", None, "z"),
        ("a", 1, None),
        ("b", None, "x"),
        ("b", None, "y"),
        (None, 2, "p"),
        (None, 2, "p"),
    ]
    latest_df = get_latest_per_key(
        spark.createDataFrame(rows, "key string, version int, text string"),
        ["key"],
        ["version"],
    )
    assert to_multiset(latest_df) == {
        ("a", 1, None): 1,
        ("b", None, "y"): 1,
        (None, 2, "p"): 1,
    }


@pytest.mark.parametrize(("nulls_match", "for_null"), [(False, None), (True, "none")])
def test_lookup_join_is_null_safe_only_when_requested(spark, nulls_match, for_null):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame(
        [("a", "letter"), (None, "none")], "key string, found string"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], nulls_match=nulls_match)
    assert to_multiset(joined_df) == {
        ("a", "letter"): 1,
        ("", None): 1,
        (None, for_null): 1,
    }


@pytest.mark.parametrize("how", ["inner", "semi"])
def test_lookup_join_pushes_down_not_null_filter(spark, tmp_path, capsys, how):
    spark.range(9).selectExpr("nullif(id % 3, 0) AS key").write.parquet(
        str(tmp_path / "rows")
    )
    joined_df = lookup_join(
        spark.read.parquet(str(tmp_path / "rows")),
        spark.range(2).toDF("key"),
        ["key"],
        how,
    )
    assert to_multiset(joined_df) == {(1,): 3}
    joined_df.explain("formatted")
    assert "PushedFilters: [IsNotNull(key)]" in capsys.readouterr().out


def test_lookup_join_salts_null_keys_without_dropping_rows(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(0, 2000, 1, 2).selectExpr("if(id < 100, id, NULL) AS key", "id")
    lookup_df = spark.range(50).selectExpr("int(nullif(id, 0)) AS key", "-id AS found")
    joined_df = lookup_join(df, lookup_df, ["key"], scatter_by=["id"])
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", "left"))
    assert max(to_multiset(joined_df.select(spark_partition_id())).values()) < 600


def test_lookup_join_allows_aqe_skew_join_against_aggregate(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.max("count"), count("*"), F.max("payload")
    )
    assert joined_df.collect()[0][:2] == (30_000, 90_000)
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_fan_out_join_spreads_hot_key_across_partitions_without_dropping_rows(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    left_df = spark.createDataFrame(
        [(-1, "a"), (-1, "b"), (1, "c"), (-5, "d"), (None, "e")],
        "key long, name string",
    )
    right_df = spark.range(0, 3000, 1, 6).selectExpr(
        "if(id % 3 = 0, -1, nullif(id, 2)) AS key", "id % 2 AS payload"
    )
    joined_df = fan_out_join(left_df, right_df, ["key"], rows_per_task=50)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", "left"))
    assert max(to_multiset(joined_df.select(spark_partition_id())).values()) < 1200


def test_as_of_join_matches_brute_force(spark):
    rng, keys = Random(1), ["a", "b", None]
    days = [date(1969, 11, 1) + timedelta(offset) for offset in range(150)]
    events = [(key, day) for key in keys for day in rng.sample(days, 12)]
    rows = [(key, day) for key in [*keys, "c"] for day in days]

    def get_latest_event_date(key: str | None, day: date) -> date | None:
        recent = [
            event_day
            for event_key, event_day in events
            if key and event_key == key and 0 <= (day - event_day).days <= 9
        ]
        return max(recent, default=None)

    joined_df = as_of_join(
        spark.createDataFrame(rows, "key string, day date"),
        spark.createDataFrame(events, "key string, seen date"),
        "key",
        "day",
        "seen",
        max_days=9,
    )
    assert to_multiset(joined_df) == {
        (key, day, get_latest_event_date(key, day)): 1 for key, day in rows
    }


def test_with_rank_sums_preceding_weights_across_buckets(spark):
    rows = [
        (group, value, value % 4 + 1)
        for group in ("a", None)
        for value in range(-20, 30)
    ]
    df = spark.createDataFrame(rows, "team string, value int, weight int")
    ranked_df = with_rank(
        df, ["team"], ["value"], floor(col("value") / 7), col("weight")
    )
    weights = {value: weight for _, value, weight in rows}
    assert to_multiset(ranked_df.select("team", "value", "ahead", "total")) == {
        (
            group,
            value,
            sum(weights[other] for other in weights if other < value),
            sum(weights.values()),
        ): 1
        for group, value, _ in rows
    }


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    top_df = get_top_n_per_group(
        spark.range(100).withColumn("team", col("id") % 2), ["team"], [desc("id")], 2
    )
    assert to_multiset(top_df) == {
        (99, 1, 1): 1,
        (97, 1, 2): 1,
        (98, 0, 1): 1,
        (96, 0, 2): 1,
    }
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out


@pytest.mark.parametrize(
    "chain",
    [Random(2).sample(range(100, 1000), 60), range(100, 400)],
    ids=["mixed", "sorted"],
)
@pytest.mark.parametrize("few_tasks", ["true", "false"])
def test_connected_components_handle_long_chains_and_high_degree_links(
    spark, settings, chain, few_tasks
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": few_tasks})
    memberships = [
        (member, f"link {i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(member, "hub") for member in range(2000, 2300)] * 2
    memberships += [
        (1, "pair"),
        (2, "pair"),
        (3, "alone"),
        (4, None),
        (5, None),
        (None, "alone"),
    ]
    with ScratchSpace(spark) as scratch:
        memberships_df = spark.createDataFrame(memberships, "member long, link string")
        groups = to_multiset(
            find_linked_groups(memberships_df, "member", "link", scratch)
        )
    assert groups == {
        (member, min(group)): 1
        for group in (chain, range(2000, 2300), (1, 2))
        for member in group
    }
