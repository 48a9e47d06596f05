"""Tests that dictionary encoding and repartitioning by key do not change results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import count
from ebbflow.operators.codebook import Codebook
from ebbflow.operators.joins import fan_out_join, lookup_join, with_totals
from ebbflow.operators.placement import PARTITION_KEY, repartition_by_keys
from ebbflow.sources.folders import ScratchSpace
from tests.comparing import to_multiset


def test_codebook_round_trips_rare_long_empty_and_null_strings(spark):
    columns = [f"text_{i}" for i in range(9)]
    values = [
        None,
        "",
        " ",
        "null",
        'a "b" \\ é\n',
        "long " * 500,
        *map(str, range(300)),
    ]
    rows = [
        [values[(row_idx + col_idx) % len(values)] for col_idx in range(9)]
        for row_idx in range(len(values))
    ]
    df = spark.createDataFrame(
        [*rows, *rows, [None] * 9], ", ".join(f"{name} string" for name in columns)
    )
    codebook = Codebook.of(df, columns)
    assert to_multiset(codebook.unpack(codebook.pack(df).distinct())) == to_multiset(
        df.distinct()
    )


def test_repartitioned_rows_aggregate_and_join_without_extra_shuffle(
    spark, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.range(300).selectExpr(
        "nullif(id % 20, 0) AS key", "nullif(id % 3, 0) AS kind", "id % 7 AS payload"
    )
    right_df = spark.range(90).selectExpr(
        "nullif(id % 15, 0) AS key", "nullif(id % 2, 0) AS kind", "id AS found"
    )
    joined_df = fan_out_join(
        repartition_by_keys(left_df, ["key"], ["payload"]).distinct(),
        right_df,
        ["key", "kind"],
    )
    expected_df = left_df.distinct().join(right_df, ["key", "kind"], "left")
    assert to_multiset(joined_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_repartitioned_rows_match_null_keys_only_when_requested(spark):
    df = repartition_by_keys(
        spark.createDataFrame([("a",), ("a",), (None,)], "key string"), ["key"]
    )
    lookup_df = spark.createDataFrame(
        [("a", "letter"), (None, "none")], "key string, found string"
    )
    for nulls_match, expected_for_null in ((False, None), (True, "none")):
        joined_df = lookup_join(df, lookup_df, ["key"], nulls_match=nulls_match).drop(
            PARTITION_KEY
        )
        assert to_multiset(joined_df) == {
            ("a", "letter"): 2,
            (None, expected_for_null): 1,
        }
    assert to_multiset(
        with_totals(df, ["key"], {"rows": count("*")}).drop(PARTITION_KEY)
    ) == {("a", 2): 2, (None, None): 1}
