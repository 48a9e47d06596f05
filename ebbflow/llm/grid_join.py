"""Find near-duplicate embeddings with an exact epsilon grid order similarity join.

Unit vectors with cosine similarity of at least t are at most epsilon = sqrt(2 - 2t) apart, and so
are their projections. Vectors are sorted by cell in a grid of width epsilon on the leading principal
axes (Böhm et al., "Epsilon grid order", 2001). The sorted sequence is then self-joined recursively:
a pair of intervals is pruned if their bounding boxes are more than epsilon apart, and split
otherwise. Spark runs the recursion down to the block level using only the bounding boxes. Each task
continues it within one block pair and emits link counts and a spanning forest instead of all pairs.

Pruning is data-dependent: it improves with the share of variance explained by the leading axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations_with_replacement, product
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    lit,
    size,
    transform,
    when,
)

from ebbflow.llm.vectors import to_matrix, deduplicate_vectors
from ebbflow.operators.components import connected_components, find_component_roots
from ebbflow.operators.joins import lookup_join
from ebbflow.operators.ranking import with_preceding_sum
from ebbflow.sources.folders import ScratchSpace

BLOCK_ROWS = 8192
GRID_AXES = 8

_LEAF_ROWS = 512
_FAN_OUT = 16

# Rounding tolerance for distances and single-precision cosines, which are used only to prune pairs.
_MARGIN = 1e-3


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float,
    num_axes: int = GRID_AXES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per ID with its neighbor count (``n_links``), the smallest ID in its connected
    component (``component_id``), and whether it is that representative (``kept``). Null, empty and
    zero vectors have no links, nor do vectors with a null or non-finite element. Identical vectors
    are always linked and are deduplicated before the join. Short vectors are zero-padded. Rows with
    a null ID are dropped, and duplicate IDs keep their greatest finite vector. Empty input returns
    an empty DataFrame.
    """
    with ScratchSpace(vectors.sparkSession) as scratch:
        nonzero_embedding = when(
            exists("embedding", lambda x: x != 0), col("embedding")
        )
        vectors = scratch.keep(
            deduplicate_vectors(vectors).withColumn("embedding", nonzero_embedding)
        )
        vector_counts = (
            vectors.dropna()
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        distinct_vectors = scratch.keep(vector_counts)

        links = scratch.keep(
            _compute_links(distinct_vectors, min_cosine, num_axes, block_rows, scratch)
        )
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(
            links.where("node != root").selectExpr("node AS a", "root AS b"), scratch
        )
        labeled_vectors = distinct_vectors.join(link_counts, "node", "left").join(
            components, "node", "left"
        )
        result = lookup_join(vectors, labeled_vectors, ["embedding"]).selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component, node, vec_id) AS component_id",
        )
        return ScratchSpace(vectors.sparkSession).keep(
            result.withColumn("kept", expr("vec_id = component_id"))
        )


def compute_principal_axes(vectors: DataFrame, dim: int, num_axes: int) -> np.ndarray:
    """Return the leading principal axes of the normalized vectors as columns. Only second moments are collected."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [
                    _normalize_rows(to_matrix(batch["embedding"], dim)),
                    np.ones(len(batch)),
                ]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"place": np.arange(moments.size), "moment": moments.ravel()}
        )

    partial_moments = vectors.select("embedding").mapInArrow(
        compute_moments, "place long, moment double"
    )
    summed_moments = (
        partial_moments.groupBy("place")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("place")
    )
    moments = summed_moments["moment"].to_numpy().reshape(dim + 1, dim + 1)
    scatter = (
        moments[:-1, :-1]
        - np.outer(moments[-1, :-1], moments[-1, :-1]) / moments[-1, -1]
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes].copy()


def assign_grid_blocks(
    vectors: DataFrame,
    axes: np.ndarray,
    epsilon: float,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add each vector's projection onto ``axes`` (``point``) and its ``block``, a range of rows in grid order.

    Rows are also sorted within each cell, so block sizes stay balanced even when cells are skewed.
    """

    def project(embeddings: pa.Array) -> pa.Array:
        points = _normalize_rows(to_matrix(embeddings, len(axes))) @ axes
        return pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1]).cast(
            pa.list_(pa.float64())
        )

    projected = vectors.withColumn(
        "point", arrow_udf(project, "array<double>")("embedding")
    )
    with_cells = projected.withColumn(
        "cell", transform("point", lambda x: floor(x / epsilon))
    )
    ranked = with_preceding_sum(
        with_cells, [], ["cell", "point", "node"], lit(1), scratch
    )
    return ranked.select(
        *projected.columns, expr(f"int(ahead div {block_rows}) AS block")
    )


def find_candidate_block_pairs(
    blocked_vectors: DataFrame, num_axes: int, epsilon: float, scratch: ScratchSpace
) -> DataFrame:
    """Find block pairs ``(a, b)``, a <= b, that may contain vectors within ``epsilon``, pruning top-down."""
    bound_aggs = [
        agg_func(f"{name}_{axis}").alias(f"{name}_{axis}")
        for axis in range(num_axes)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    corner_exprs = [
        f"point[{axis}] AS {name}_{axis}"
        for axis in range(num_axes)
        for name in ("low", "high")
    ]
    bounding_boxes = scratch.keep(
        blocked_vectors.selectExpr("block", *corner_exprs)
        .groupBy("block")
        .agg(*bound_aggs)
    )
    gaps = [
        f"greatest(a_low_{axis} - b_high_{axis}, b_low_{axis} - a_high_{axis}, 0)"
        for axis in range(num_axes)
    ]
    distance = F.sqrt(sum(expr(gap) ** 2 for gap in gaps))
    last_block = bounding_boxes.agg(F.max("block")).first()[0]

    def find_interval_pairs(span: int) -> DataFrame:
        if span > last_block:
            return blocked_vectors.sparkSession.sql("SELECT 0 AS a, 0 AS b")
        intervals = bounding_boxes.groupBy(
            expr(f"int(block DIV {span})").alias("interval")
        ).agg(*bound_aggs)
        pairs = find_interval_pairs(span * _FAN_OUT)
        for side in ("a", "b"):
            child_ids = expr(
                f"explode(sequence({side} * {_FAN_OUT}, ({side} + 1) * {_FAN_OUT} - 1))"
            )
            prefixed_intervals = intervals.toDF(
                side, *(f"{side}_{name}" for name in intervals.columns[1:])
            )
            pairs = pairs.withColumn(side, child_ids).join(prefixed_intervals, side)
        return pairs.where((col("a") <= col("b")) & (distance <= epsilon)).select(
            "a", "b"
        )

    return find_interval_pairs(1)


def iter_candidate_leaf_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float, leaf_rows: int
) -> Iterator[tuple]:
    """Recurse within a task, yielding each distinct pair of leaf intervals that may contain points within ``epsilon``."""

    @cache
    def get_bounding_box(rows: range) -> tuple[np.ndarray, np.ndarray]:
        return points[rows.start : rows.stop].min(axis=0), points[
            rows.start : rows.stop
        ].max(axis=0)

    def split_range(rows: range) -> list[range]:
        return (
            [rows]
            if len(rows) <= leaf_rows
            else [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        )

    def join_ranges(a: range, b: range) -> Iterator[tuple[slice, slice]]:
        (a_low, a_high), (b_low, b_high) = get_bounding_box(a), get_bounding_box(b)
        if np.linalg.norm(np.maximum(a_low - b_high, b_low - a_high).clip(0)) > epsilon:
            return
        if max(len(a), len(b)) <= leaf_rows:
            yield slice(a.start, a.stop), slice(b.start, b.stop)
        else:
            for pair in (
                combinations_with_replacement(split_range(a), 2)
                if a == b
                else product(split_range(a), split_range(b))
            ):
                yield from join_ranges(*pair)

    return join_ranges(left, right)


def _compute_links(
    distinct_vectors: DataFrame,
    min_cosine: float,
    num_axes: int,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the link count (``links``) and local component ``root`` of each linked ``node`` per block pair."""
    (dim,) = distinct_vectors.agg(F.max(size("embedding"))).first()
    if dim is None:
        return distinct_vectors.selectExpr("node", "node AS root", "copies AS links")
    epsilon = sqrt(max(2 - 2 * min_cosine, 0)) + _MARGIN
    axes = compute_principal_axes(distinct_vectors, dim, num_axes)
    blocked_vectors = scratch.keep(
        assign_grid_blocks(distinct_vectors, axes, epsilon, block_rows, scratch)
    )
    pairs = scratch.keep(
        find_candidate_block_pairs(blocked_vectors, axes.shape[1], epsilon, scratch)
    )
    pairs_by_block = pairs.withColumn("block", explode(array_distinct(array("a", "b"))))
    grouped_by_pair = (
        blocked_vectors.drop("point").join(pairs_by_block, "block").groupBy("a", "b")
    )
    return grouped_by_pair.applyInArrow(
        lambda table: _join_blocks(table, axes, epsilon, min_cosine),
        "node long, root long, links long",
    )


def _join_blocks(
    table: pa.Table, axes: np.ndarray, epsilon: float, min_cosine: float
) -> pa.Table:
    """Run the similarity join within one block or between two blocks."""
    matrix = _rescale_rows(to_matrix(table["embedding"], len(axes)))
    blocks = table["block"].to_numpy()
    points = _normalize_rows(matrix) @ axes
    order = np.lexsort([points[:, 0], *np.floor(points / epsilon).T[::-1], blocks])
    matrix, points = matrix[order], points[order]
    nodes = table["node"].to_numpy()[order]
    copy_counts = table["copies"].to_numpy()[order]
    norms = np.linalg.norm(matrix, axis=1)
    normalized_f32 = _normalize_rows(matrix).astype(np.float32)

    first_block = range(np.count_nonzero(blocks == blocks.min()))
    link_counts = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for left, right in iter_candidate_leaf_pairs(
        points,
        first_block,
        range(len(first_block), len(table)) or first_block,
        epsilon,
        _LEAF_ROWS,
    ):
        is_candidate = (
            normalized_f32[left] @ normalized_f32[right].T >= min_cosine - _MARGIN
        )
        if left == right:
            is_candidate = np.triu(is_candidate, 1)
        a = left.start + np.flatnonzero(is_candidate.any(axis=1))
        b = right.start + np.flatnonzero(is_candidate.any(axis=0))
        is_linked = (
            matrix[a] @ matrix[b].T / np.outer(norms[a], norms[b]) >= min_cosine
        ) & (a[:, None] < b)
        if is_linked.any():
            link_counts[a] += is_linked @ copy_counts[b]
            link_counts[b] += copy_counts[a] @ is_linked
            a_indices, b_indices = np.nonzero(
                is_linked & (roots[a][:, None] != roots[b])
            )
            roots = find_component_roots(
                roots[a[a_indices]], roots[b[b_indices]], len(table)
            )[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow and underflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
