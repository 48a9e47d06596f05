"""Tests for exact top-k search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PythonException

from ebbflow.llm.top_k import quantize_vectors, filter_by_cutoff, top_inner_products
from tests.comparing import to_multiset
from tests.llm.corpus import with_clashing_columns


def table(spark, rows, element_type: str = "long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def brute_force(queries: dict, vectors: dict, k: int) -> dict:
    results = {}
    for query_id, query_vector in queries.items():
        scores = {
            id_: sum(x * y for x, y in zip(query_vector, vector))
            for id_, vector in vectors.items()
            if id_ != query_id
        }
        top_ids = sorted(scores, key=lambda id_: (-scores[id_], id_))[:k]
        results |= {
            (query_id, rank, id_, scores[id_]): 1 for rank, id_ in enumerate(top_ids, 1)
        }
    return results


@pytest.mark.parametrize(("greatest", "lists"), [(2, 2), (50_000, 3), (300_000_000, 9)])
def test_search_matches_brute_force_across_blocks(spark, greatest, lists):
    matrix = np.random.default_rng(1).integers(-greatest, greatest + 1, (240, 7))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    queries = {id_: vector for id_, vector in vectors.items() if id_ % 2 == 0}
    result_df = top_inner_products(
        table(spark, queries.items()),
        table(spark, vectors.items()),
        5,
        lists,
        block_rows=70,
    )
    assert to_multiset(result_df) == brute_force(queries, vectors, 5)


def test_uniform_threshold_keeps_all_scores_at_or_above_cutoff():
    scores = np.random.default_rng(2).integers(-9, 10, (3, 41, 200))
    cutoffs = np.arange(-20, 21)
    query_indices, row_indices, totals = filter_by_cutoff(scores, cutoffs)
    assert np.array_equal(
        [query_indices, row_indices], np.nonzero(scores.sum(axis=0) >= cutoffs[:, None])
    )
    assert np.array_equal(totals, scores.sum(axis=0)[query_indices, row_indices])


def test_handles_edge_case_rows_and_extra_columns(spark):
    rows = [
        (1, [0.5, -0.01]),
        (1, [0.5, -0.01]),
        (2, [0.0, 0.0]),
        (3, [-1.0]),
        (4, []),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("-inf"), 1.0]),
    ]
    vectors_df = with_clashing_columns(
        quantize_vectors(with_clashing_columns(table(spark, rows, "float")), 64)
    )
    valid_vectors = {1: [32, -1], 2: [0, 0], 3: [-64], 4: []}
    assert to_multiset(top_inner_products(vectors_df, vectors_df, 20)) == brute_force(
        valid_vectors, valid_vectors, 20
    )


def test_rejects_scores_that_overflow_int64(spark):
    vectors_df = table(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="smaller scale"):
        top_inner_products(vectors_df, vectors_df, 1).collect()


def test_handles_empty_queries_or_vectors(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert top_inner_products(non_empty_df, empty_df, 3).isEmpty()
    assert top_inner_products(empty_df, non_empty_df, 3).isEmpty()
