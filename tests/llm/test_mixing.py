"""Tests for mixing sources according to target weights."""

from __future__ import annotations

from collections import Counter
from math import ceil, floor
from random import Random

import pytest

from ebbflow.llm.mixing import assign_cyclic_weights, mix, plan_mix
from tests.comparing import to_multiset
from tests.llm.corpus import documents, with_clashing_columns


def make_weights_df(spark, weights: dict):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources = [None, "b", "B", "\U0001f600", "～", "", "b"]
    docs = documents(
        spark,
        [(id_, "", source) for id_, source in enumerate(sources)],
        "source string",
    )
    weights = dict(assign_cyclic_weights(docs, [5, 2, 1]).collect())
    assert weights == {"": 5, "B": 2, "b": 1, "～": 5, "\U0001f600": 2, None: 1}


def test_sources_reach_targets_regardless_of_partitioning(spark, settings):
    random = Random(1)
    sizes = {
        "tiny": [10] * 10,
        "small": [20] * 90,
        None: [random.randint(1, 60) for _ in range(200)],
    }
    sizes["hot"] = [
        random.choice([7, 7, 7, random.randint(1, 200)]) for _ in range(600)
    ]
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    docs = documents(
        spark,
        [(id_, "w " * size, source) for id_, (source, size) in enumerate(rows)],
        "source string",
    )
    weights = make_weights_df(spark, {"tiny": 30, "small": 2, None: 1, "hot": 3})
    plan = plan_mix(docs, weights).collect()

    # The "small" source only exceeds its repeat cap after the excess from "tiny" is redistributed.
    remaining = sum(size for _, size in rows) - 300 - 5400
    for source, target in {
        "tiny": 300,
        "small": 5400,
        None: remaining / 4,
        "hot": remaining * 3 / 4,
    }.items():
        source_rows, rate = [row for row in plan if row.source == source], target / sum(
            sizes[source]
        )
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(sizes[source])
        )
        assert {row.copies for row in source_rows} <= {floor(rate), ceil(rate)}
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) < max(sizes[source])

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert Counter(plan_mix(docs.repartition(5), weights).collect()) == Counter(plan)


def test_handles_edge_cases_and_extra_columns(spark):
    included = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "other", "s"),
        (None, "c\td\ne", None),
        (2, "w " * 100_000, "s"),
    ]
    excluded = [
        (3, None, "s"),
        (4, " \n", "s"),
        (5, "no weight", "unlisted"),
        (6, None, "empty"),
    ]
    docs = with_clashing_columns(documents(spark, included + excluded, "source string"))
    mixed = mix(
        docs,
        make_weights_df(spark, {"s": 1, None: 1, "empty": 1}),
        share=5,
        max_repeats=2,
    )
    assert mixed.columns == docs.columns
    assert to_multiset(mixed) == Counter(
        (*row, *docs.first()[3:]) for row in included * 2
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [], "source string")
    assert mix(docs, assign_cyclic_weights(docs, [1])).isEmpty()
