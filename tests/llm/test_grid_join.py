"""Tests for the grid join that detects near-duplicate embeddings."""

from __future__ import annotations

import numpy as np
import pytest

from ebbflow.llm.grid_join import (
    find_candidate_block_pairs,
    iter_candidate_leaf_pairs,
    find_near_duplicate_vectors,
)
from ebbflow.sources.folders import ScratchSpace
from tests.comparing import to_multiset
from tests.llm.corpus import brute_force_components, with_clashing_columns


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


@pytest.mark.parametrize(
    ("width", "min_cosine", "block_rows"), [(3, 0.998, 40), (12, 0.9, 700)]
)
def test_join_matches_brute_force(spark, width, min_cosine, block_rows):
    random = np.random.default_rng(1)
    matrix = random.normal(size=(1500, width))
    matrix[:100] = matrix[0] + random.normal(0, 0.2, (100, width))
    matrix[100:160] = matrix[1]
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= min_cosine) & ~np.eye(
        len(matrix), dtype=bool
    )
    labels = brute_force_components(
        list(range(len(matrix))), set(map(tuple, np.argwhere(adjacency).tolist()))
    )

    result = find_near_duplicate_vectors(
        table(spark, enumerate(matrix.tolist())), min_cosine, block_rows=block_rows
    )
    assert to_multiset(result) == {
        (id_, adjacency[id_].sum(), label, id_ == label): 1
        for id_, label in labels.items()
    }


def test_prunes_distant_block_and_leaf_pairs(spark):
    collinear_points = spark.range(400).selectExpr(
        "int(id div 10) AS block", "array(id / 100, 0d) AS point"
    )
    with ScratchSpace(spark) as scratch:
        block_pairs = to_multiset(
            find_candidate_block_pairs(collinear_points, 2, 0.05, scratch)
        )
    assert block_pairs == {(a, b): 1 for a in range(40) for b in (a, a + 1) if b < 40}

    leaf_pairs = iter_candidate_leaf_pairs(
        np.arange(64.0)[:, None], range(64), range(64), epsilon=2, leaf_rows=8
    )
    assert sorted((a.start, b.start) for a, b in leaf_pairs) == [
        (a, b) for a in range(0, 64, 8) for b in (a, a + 8) if b < 64
    ]


def test_handles_edge_cases_and_extra_columns(spark):
    # The first two vectors have a cosine similarity of exactly 0.9.
    linked = [
        (1, [9.0, 3.0, 3.0, 1.0]),
        (2, [1.0]),
        (2, [1.0]),
        (3, [1e300, 0.0]),
        (4, [0.0, 1e-300]),
        (5, [0.0, 2.0]),
    ]
    isolated = [
        None,
        [],
        [0.0],
        [0.0],
        [1.0, None],
        [float("nan")],
        [float("nan")],
        [float("inf")],
        [-1.0],
    ]
    rows = [*linked, *enumerate(isolated, 10), (None, [1.0])]
    result = find_near_duplicate_vectors(with_clashing_columns(table(spark, rows)), 0.9)
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    assert to_multiset(result) == dict.fromkeys(
        expected + [(id_, 0, id_, True) for id_, _ in enumerate(isolated, 10)], 1
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, []), 0.9).isEmpty()
