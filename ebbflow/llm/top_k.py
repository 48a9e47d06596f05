"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into m ranges. Each range produces one list of partial scores per query,
and a row's score is the sum of its entries in the m lists (Cao and Wang, "Efficient top-K query
calculation in distributed networks", 2004). Queries and rows are hash-partitioned into blocks, and
each task holds the lists for one pair of query block and row block.

1. Each task reports the total scores of the top rows in its lists. A query's k-th highest reported
   score is a safe cutoff, because k rows are known to reach it.
2. The cutoff is sent to all tasks along with its query. A row can only reach it by scoring at least
   cutoff / m in some list, so only entries that meet this uniform threshold are collected. They
   give an upper bound on each row's score, since all other entries are below the threshold.
3. Rows whose upper bound reaches the cutoff have their missing entries looked up and are ranked exactly.

A row's partial scores are local to one task, so only cutoffs and top candidates are shuffled, never the lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from ebbflow.llm.vectors import to_matrix, is_finite, deduplicate_vectors
from ebbflow.operators.ranking import get_top_n_per_group
from ebbflow.sources.folders import ScratchSpace

# Each side is replicated once per block of the other, so blocks are as large as a task can easily hold.
BLOCK_ROWS = 32_768

_QUERIES_PER_BATCH = 64

# Limit on score magnitude, leaving headroom for the upper bounds to fit in 64 bits.
_SCORE_LIMIT = 1 << 61


def quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Drop non-finite vectors and quantize each component x to the integer ``floor(scale * x)``."""
    quantized = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    return vectors.where(is_finite("embedding")).select(
        "vec_id", quantized.alias("embedding")
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    num_lists: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``. Rows with the query's own id are
    excluded. Ties go to the smaller id, and all rows are returned if there are fewer than ``k``.
    Rows with a null id, vector or component are ignored, duplicate ids keep only their greatest
    vector, and short vectors are zero-padded. An empty input gives an empty result. An error is
    raised if vector norms allow a score to exceed 2**61, since the result could not be exact.
    """
    scratch = ScratchSpace(vectors.sparkSession)
    queries, vectors = scratch.keep_all(
        *(deduplicate_vectors(df).dropna() for df in (queries, vectors))
    )
    (query_count, query_dim), (row_count, row_dim) = (
        df.agg(count("*"), F.max(size("embedding"))).first()
        for df in (queries, vectors)
    )
    dim = max(query_dim or 0, row_dim or 0)
    num_query_blocks = ceil(query_count / block_rows) or 1
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    block_counts = {
        "query_block": num_query_blocks,
        "row_block": ceil(max(row_count / block_rows, parallelism / num_query_blocks)),
    }

    def run_phase(phase_queries: DataFrame, select_candidates: Callable) -> DataFrame:
        def search(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            result_batches = [
                _select_top_k(
                    batch["vec_id"].to_numpy(),
                    row_block["vec_id"].to_numpy(),
                    *select_candidates(batch, scores),
                    k,
                )
                for batch, scores in _iter_score_batches(
                    query_block, row_block, dim, num_lists
                )
            ]
            schema = pa.schema(
                dict.fromkeys(["query_id", "vec_id", "score"], pa.int64())
            )
            return pa.Table.from_batches(result_batches, schema)

        block_pairs = _group_by_block_pair(
            phase_queries, "query_block", block_counts
        ).cogroup(_group_by_block_pair(vectors, "row_block", block_counts))
        candidates = block_pairs.applyInArrow(
            search, "query_id long, vec_id long, score long"
        )
        return get_top_n_per_group(
            candidates, ["query_id"], [desc("score"), asc("vec_id")], k
        )

    # Take k + 1 candidates per list, since one of them may be the query itself.
    initial_top_k = run_phase(
        queries, lambda _, scores: find_top_candidates(scores, k + 1)
    )
    cutoffs = initial_top_k.where(col("position") == k).selectExpr(
        "query_id AS vec_id", "score AS cutoff"
    )
    with_cutoffs = scratch.keep(
        queries.join(cutoffs, "vec_id", "left").fillna({"cutoff": -_SCORE_LIMIT})
    )
    ranked = run_phase(
        with_cutoffs,
        lambda batch, scores: filter_by_cutoff(scores, batch["cutoff"].to_numpy()),
    )
    return ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")


def find_top_candidates(
    scores: np.ndarray, top_n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run phase 1 on ``scores[list, query, row]``: return (query, row, total score) for each list's top entries."""
    _, num_queries, num_rows = scores.shape
    num_skipped = max(num_rows - top_n, 0)
    top_rows = np.argpartition(scores, num_skipped, axis=2)[:, :, num_skipped:]
    query_idx, row_idx = np.divmod(
        np.unique(top_rows + num_rows * np.arange(num_queries)[:, None]), num_rows
    )
    return (
        query_idx,
        row_idx,
        scores[:, query_idx, row_idx].astype(np.int64).sum(axis=0),
    )


def filter_by_cutoff(
    scores: np.ndarray, cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run phases 2 and 3 on ``scores[list, query, row]``: return (query, row, total score) where the cutoff is met."""
    thresholds = -(-cutoffs // len(scores))
    meets_threshold = scores >= thresholds[:, None].astype(scores.dtype)
    query_idx, row_idx = np.nonzero(meets_threshold.any(axis=0))

    upper_bounds = len(scores) * (thresholds[query_idx] - 1)
    for partial_scores, is_known in zip(scores, meets_threshold[:, query_idx, row_idx]):
        upper_bounds[is_known] += partial_scores[
            query_idx[is_known], row_idx[is_known]
        ].astype(np.int64) - (thresholds[query_idx[is_known]] - 1)
    query_idx, row_idx = (
        indices[upper_bounds >= cutoffs[query_idx]] for indices in (query_idx, row_idx)
    )

    totals = scores[:, query_idx, row_idx].astype(np.int64).sum(axis=0)
    meets_cutoff = totals >= cutoffs[query_idx]
    return query_idx[meets_cutoff], row_idx[meets_cutoff], totals[meets_cutoff]


def _group_by_block_pair(
    df: DataFrame, partition_col: str, block_counts: dict[str, int]
):
    """Group by block pair, hashing each row to one block of its side and replicating it to all blocks of the other."""

    def assign_block(name: str) -> Column:
        if name == partition_col:
            return pmod(xxhash64("vec_id"), lit(block_counts[name])).cast("int")
        return explode(sequence(lit(0), lit(block_counts[name] - 1)))

    return df.select(
        "*", *(assign_block(name).alias(name) for name in block_counts)
    ).groupBy(*block_counts)


def _iter_score_batches(
    queries: pa.Table, rows: pa.Table, dim: int, num_lists: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with their ``scores[list, query, row]``, using the fastest dtype that keeps scores exact."""
    if not (len(queries) and len(rows)):
        return
    matrices = [
        to_matrix(table["embedding"], dim, np.int64) for table in (queries, rows)
    ]
    score_bound = np.prod([np.linalg.norm(matrix, axis=1).max() for matrix in matrices])
    if score_bound >= _SCORE_LIMIT:
        raise OverflowError(
            "inner products of these vectors may not fit 64 bits; quantize them with a smaller scale"
        )
    dtype = (
        np.float32
        if score_bound < 1 << 23
        else np.float64 if score_bound < 1 << 52 else np.int64
    )
    query_parts, row_parts = (
        np.array_split(matrix.astype(dtype), num_lists, axis=1) for matrix in matrices
    )
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        yield queries[batch_slice], np.stack(
            [left[batch_slice] @ right.T for left, right in zip(query_parts, row_parts)]
        )


def _select_top_k(
    query_ids: np.ndarray,
    row_ids: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Select each query's top ``k`` entries within a task, so that ties cannot inflate the shuffle."""
    query_ids = query_ids[query_idx]
    row_ids = row_ids[row_idx]
    order = np.lexsort((row_ids, -scores, query_idx))
    order = order[query_ids[order] != row_ids[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.record_batch(
        {"query_id": query_ids[order], "vec_id": row_ids[order], "score": scores[order]}
    )
