"""Exact Jaccard similarity self-join on word shingles, with prefix filtering under multiple global orderings.

Similar sets share a prefix shingle under every global ordering, so the prefix filters of several
orderings can be intersected before verification (Rong et al., "Efficient and scalable processing
of string similarity join", 2013). Candidate pairs are never materialized as rows:

1. Identical shingle sets are deduplicated.
2. Sets that share a shingle in their first (rarest-first) prefix take the one with the lowest
   novelty as their leader. Sets with the same leader form a *candidate group*, so any two similar
   sets have a group in common.
3. Groups are split into tiles of bounded size. Each tile loads the prefixes of its sets and
   intersects the filters. Only sets that still have a candidate are loaded in full and verified.
4. In a multi-tile group, sets are first compared within each tile and against the leader, which
   connects a large cluster of near-duplicates in linear time. Sets outside the group's largest
   connected component are then compared against the rest of the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ebbflow.llm.arrays import factorize, pack_binary, unpack_binary
from ebbflow.llm.shingles import SimilarityConfig, profiles
from ebbflow.operators.components import connected_components, find_component_roots
from ebbflow.operators.joins import lookup_join
from ebbflow.operators.ranking import get_top_n_per_group
from ebbflow.session import setting
from ebbflow.sources.folders import ScratchSpace

BLOCK_SETS = 512

# A set larger than this counts as multiple sets toward the block size.
_MAX_SHINGLES_PER_SET = 2048
_SHINGLES_PER_BATCH = 4096

# Broadcast up to this many ids to filter out sets that no tile needs before shuffling.
_MAX_BROADCAST_IDS = 2_000_000

# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``n_shingles`` and a ``component_id`` for each document (``doc_id``, ``text``).

    The ``component_id`` is the smallest id in the document's connected component. Two documents
    share an edge if their full-text similarity is at or above the threshold. Null or blank texts
    have no shingles and no edges. Rows with a null id are ignored. A duplicated id yields one row,
    with the edges of all its texts and their maximum shingle count. Empty input gives empty output.
    """
    with _open_similarity_join(docs, similarity, block_sets) as join:
        edges = join.scratch.keep(join.links(join.first_tiles(), spanning=True))
        components = join.scratch.keep(
            connected_components(edges.union(join.copies()), join.scratch)
        )
        if join.has_large_circles():
            cross_block_edges = join.links(
                join.further_tiles(components), spanning=True, min_blocks=2
            )
            components = connected_components(
                cross_block_edges.union(components), join.scratch
            )
        sizes = join.profiles.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
        labelled = sizes.join(
            components.toDF("doc_id", "component_id"), "doc_id", "left"
        )
        result = labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
        return ScratchSpace(docs.sparkSession).keep(result)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return the edges underlying :func:`cluster_near_duplicates`, as id pairs with ``a`` > ``b``.

    Documents with identical shingle sets are paired only with the smallest id among them and
    flagged as ``copy``. That id represents them in edges between distinct sets, all of which are returned.
    """
    with _open_similarity_join(docs, similarity, block_sets) as join:
        tiles = join.first_tiles().union(join.further_tiles())
        edges = join.links(tiles, spanning=False).withColumn("copy", lit(False))
        return ScratchSpace(docs.sparkSession).keep(
            edges.union(join.copies().withColumn("copy", lit(True))).distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unmodified rows of ``docs`` with the smallest id in each :func:`cluster_near_duplicates` cluster.

    Rows with the same id and text are deduplicated. Rows with a null id or no words are never near-duplicates.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("content")
    )
    representatives = rows.join(duplicate_ids, "doc_id", "left_anti")
    return get_top_n_per_group(
        representatives, ["doc_id", "content"], [col("content")], 1
    ).select("row.*")


@contextmanager
def _open_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, block_sets: int
) -> Iterator[_SimilarityJoin]:
    with ScratchSpace(docs.sparkSession) as scratch, setting(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        yield _SimilarityJoin(docs, similarity, block_sets, scratch)


class _SimilarityJoin:
    """Materialized shingle sets and candidate groups for one join.

    Each distinct set is keyed by its digest and its smallest ``doc_id``.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        block_sets: int,
        scratch: ScratchSpace,
    ):
        self.scratch = scratch
        self.profiles = scratch.keep(profiles(docs, similarity))
        self._similarity = similarity
        self._open = self.profiles.where("digest IS NOT NULL")
        self._firsts = self._open.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))

        load = greatest(ceil(col("size") / _MAX_SHINGLES_PER_SET), lit(1))
        sets = self._open.select(
            "digest",
            "doc_id",
            "novelty",
            load.alias("load"),
            expr("prefixes[0] AS prefix"),
        )
        sets = lookup_join(sets, self._firsts, ["digest", "doc_id"], "left_semi")
        postings = sets.withColumn("shingle", explode_outer("prefix")).drop("prefix")
        leaders = postings.groupBy("shingle").agg(
            F.min(struct("novelty", "doc_id"))["doc_id"].alias("leader"),
            count("*").alias("sets"),
        )
        with_leaders = lookup_join(
            postings, leaders.where("sets > 1"), ["shingle"], "inner"
        )
        members = scratch.keep(
            with_leaders.select("leader", "digest", "doc_id", "load").distinct()
        )

        self._block_sets = block_sets
        groups = members.groupBy("leader").agg(
            self._blocks(F.sum("load")).alias("blocks")
        )
        self._members = scratch.keep(lookup_join(members, groups, ["leader"], "inner"))

    def copies(self) -> DataFrame:
        """Return edges ``(a, b)`` from each document to the smallest id with an identical shingle set."""
        with_min_id = lookup_join(
            self._open.select("digest", "doc_id"),
            self._firsts.toDF("digest", "b"),
            ["digest"],
            "inner",
        )
        return with_min_id.selectExpr("doc_id AS a", "b").where("a != b")

    def has_large_circles(self) -> bool:
        """Return whether any candidate group spans more than one tile."""
        return not self._members.where("blocks > 1").isEmpty()

    def first_tiles(self) -> DataFrame:
        """Build one tile per block of each candidate group, replicating the leader to each."""
        hashed_block = array(_hash_to_block(col("blocks")))
        blocks = when(
            expr("doc_id = leader"), expr("sequence(0L, blocks - 1)")
        ).otherwise(hashed_block)
        assignments = self._members.withColumn("block", explode(blocks))
        return _assign_tiles(
            assignments.withColumns({"other": col("block"), "team": col("doc_id")})
        )

    def further_tiles(self, components: DataFrame | None = None) -> DataFrame:
        """Build two-block tiles covering all pairs in a multi-block group not already connected in ``components``."""
        members = (
            self._members.where("blocks > 1")
            .drop("blocks")
            .withColumn("team", col("doc_id"))
        )
        if components is not None:
            labelled = lookup_join(
                members, components.toDF("doc_id", "component"), ["doc_id"]
            )
            members = self.scratch.keep(
                labelled.withColumn("team", coalesce("component", "team"))
            )
        component_loads = members.groupBy("leader", "team").agg(
            F.sum("load").alias("load")
        )
        groups = component_loads.groupBy("leader").agg(
            F.max(struct("load", "team"))["team"].alias("largest"),
            self._blocks(F.max("load")).alias("inner"),
            self._blocks(F.sum("load") - F.max("load")).alias("outer"),
        )
        # The largest component's blocks are numbered last and paired only with blocks outside it.
        inner = col("inner")
        outer = col("outer")
        in_largest = expr("team = largest")
        block = when(in_largest, outer + _hash_to_block(inner)).otherwise(
            _hash_to_block(outer)
        )
        other_blocks = sequence(
            lit(0), when(in_largest, outer).otherwise(outer + inner) - 1
        )
        assignments = lookup_join(
            members, groups.where(outer > 0), ["leader"], "inner"
        ).withColumn("block", block)
        return _assign_tiles(
            assignments.withColumn("other", explode(other_blocks)).where(
                "other != block"
            )
        )

    def links(self, tiles: DataFrame, spanning: bool, min_blocks: int = 1) -> DataFrame:
        """Return edges ``(a, b)`` between similar sets in different components (``team``) of each tile.

        If ``spanning`` is true, return only enough edges to preserve connectivity. The tiles must
        come from candidate groups with at least ``min_blocks`` blocks.
        """
        similarity = self._similarity
        join_keys = ["digest", "doc_id"]
        sets = self._open
        member_ids = self._members.where(col("blocks") >= min_blocks).select("doc_id")
        if member_ids.count() <= _MAX_BROADCAST_IDS:
            sets = sets.join(broadcast(member_ids), "doc_id", "left_semi")
        with_prefixes = lookup_join(
            tiles, sets.select(*join_keys, "size", "prefixes"), join_keys, "inner"
        )
        filtered = with_prefixes.groupBy("tile").applyInArrow(
            lambda tile: _filter_tile(tile, similarity),
            "tile string, digest binary, doc_id long, size long, seat long, candidates binary",
        )
        with_sets = lookup_join(
            filtered, sets.select(*join_keys, "shared"), join_keys, "inner"
        )
        return with_sets.groupBy("tile").applyInArrow(
            lambda tile: _verify_tile(tile, similarity, spanning), "a long, b long"
        )

    def _blocks(self, load: Column) -> Column:
        return ceil(load / self._block_sets)


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("digest"), num_blocks)


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    tile_key = concat_ws(
        " ", "leader", least("block", "other"), greatest("block", "other")
    )
    return assignments.select(tile_key.alias("tile"), "digest", "doc_id", "team")


def _filter_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the sets that have at least one candidate after length and prefix filtering.

    Each set gets a row index (``seat``) and a bitmap of its candidates' row indices.
    """
    # Sort so that row indices do not depend on input order and stay the same when a task is retried.
    tile = tile.sort_by([("digest", "ascending"), ("doc_id", "ascending")])
    sizes = tile["size"].to_numpy()
    component_ids = tile["team"].to_numpy()
    threshold = similarity.ratio
    length_mask = threshold.denominator * sizes[:, None] >= threshold.numerator * sizes
    candidates = length_mask & length_mask.T & (component_ids[:, None] != component_ids)
    for order in range(similarity.orders):
        if candidates.any():
            candidates &= (
                _compute_intersection_sizes(pc.list_element(tile["prefixes"], order))
                > 0
            )
    candidate_rows = np.flatnonzero(candidates.any(axis=1))
    bitmaps = np.packbits(candidates[np.ix_(candidate_rows, candidate_rows)], axis=1)
    indices = np.arange(len(candidate_rows) + 1)
    indexed = (
        tile.select(["tile", "digest", "doc_id", "size"])
        .take(candidate_rows)
        .append_column("seat", pa.array(indices[:-1]))
    )
    return indexed.append_column(
        "candidates", pack_binary(bitmaps.ravel(), indices * bitmaps.shape[1])
    )


def _verify_tile(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    tile = tile.take(np.unique(tile["seat"].to_numpy(), return_index=True)[1])
    bitmaps = unpack_binary(tile["candidates"].combine_chunks(), np.uint8)[0].reshape(
        len(tile), -1
    )
    a, b = np.nonzero(np.triu(np.unpackbits(bitmaps, axis=1, count=len(tile))))
    sizes = tile["size"].to_numpy()
    ids = tile["doc_id"].to_numpy()
    threshold = similarity.ratio
    overlaps = _compute_intersection_sizes(tile["shared"])[a, b]
    is_similar = threshold.denominator * overlaps >= threshold.numerator * (
        sizes[a] + sizes[b] - overlaps
    )
    a, b = a[is_similar], b[is_similar]
    if spanning:
        a, b = np.arange(len(tile)), find_component_roots(a, b, len(tile))
    return pa.table(
        {"a": np.maximum(ids[a], ids[b]), "b": np.minimum(ids[a], ids[b])}
    ).filter(ids[a] != ids[b])


def _compute_intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    rows = np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())
    codes, _ = factorize(pc.list_flatten(sets).to_numpy())
    is_shared = np.bincount(codes) > 1
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = is_shared.sum()
    for start in range(0, num_columns, _SHINGLES_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_BATCH)
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_BATCH, num_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
