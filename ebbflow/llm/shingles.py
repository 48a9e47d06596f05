"""Build each document's word shingle set and its prefixes under several global orderings.

Prefix filtering relies on the fact that two sets with a Jaccard similarity of at least t share one
of their first ``size - ceil(t * size) + 1`` elements under any global ordering. The first ordering
puts rare shingles first. The others are random, except that shingles unique to one document still
come first: they fill prefix slots without producing matches, and fill the whole prefix for most documents.

This requires the document frequency of every shingle, which is far too much data to broadcast.
Instead, documents are hash-partitioned into chunks. Each chunk pre-aggregates its shingle counts,
sends them to the buckets that sum them, and receives a one-byte frequency level per shingle. Even
a very common shingle therefore reaches its bucket only once per chunk.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ebbflow.llm.arrays import (
    ODD_MULTIPLIER,
    TokenizedTexts,
    factorize,
    lengths_to_offsets,
    pack_binary,
    positions_within_runs,
    mix64,
    unpack_binary,
)
from ebbflow.llm.texts import measure_corpus_size

CHUNK_BYTES = 4 << 20

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "novelty": pa.float64(),
        "prefixes": pa.list_(pa.list_(pa.int64())),
        "shared": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: the shingle width in ``words`` and the inclusive Jaccard similarity ``threshold``.

    ``orders`` is the number of global orderings under which candidates must share a prefix shingle.
    It affects performance only, not the result.
    """

    words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.words >= 1 and self.orders >= 1):
            raise ValueError(
                "the threshold must be above 0 and at most 1, with at least one word and one order"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and the per-text offsets into it.

    Texts are ASCII-lowercased and split on ASCII whitespace. Fewer than ``width`` words form a single shingle.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        windows *= ODD_MULTIPLIER
        windows += padded[shift : shift + len(windows)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    positions = positions_within_runs(counts)
    hashes = mix64(
        windows[np.repeat(lengths_to_offsets(lengths + width)[:-1], counts) + positions]
    )

    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    unique_indices = np.flatnonzero((positions == 0) | (hashes != np.roll(hashes, 1)))
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def profiles(
    docs: DataFrame, similarity: SimilarityConfig, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return a shingle profile with the ``doc_id`` and set ``size`` for each row with a non-null id.

    Near-duplicate candidates also get a ``digest`` of their set, the fraction of shingles unique to
    the row (``novelty``), the remaining shingles (``shared``), and the shared shingles in each
    prefix (``prefixes``).
    """
    texts = docs.select(col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    num_chunks = max(
        ceil(measure_corpus_size(texts)[1] / chunk_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def shingle_chunk(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle hashes, offsets and keys (bucket plus 32 hash bits). Collisions only inflate frequencies."""
        hashes, offsets = compute_shingle_sets(
            chunk["text"].combine_chunks(), similarity.words
        )
        return (
            hashes,
            offsets,
            (hashes >> 32) * np.uint64(num_chunks) >> 32 << 32
            | hashes & np.uint64(0xFFFFFFFF),
        )

    def count_shingles(chunk: pa.Table) -> pa.Table:
        keys, counts = np.unique(shingle_chunk(chunk)[2], return_counts=True)
        buckets, lengths = np.unique((keys >> 32).astype(np.int32), return_counts=True)
        return pa.table(
            {
                "sender": pa.repeat(chunk["chunk"][0], len(buckets)),
                "bucket": buckets,
                "shingles": pack_binary(
                    keys.astype(np.uint32), lengths_to_offsets(lengths)
                ),
                "counts": pack_binary(
                    counts.clip(max=0xFFFF).astype(np.uint16),
                    lengths_to_offsets(lengths),
                ),
            }
        )

    def compute_frequency_levels(bucket: pa.Table) -> pa.Table:
        shingles, offsets = unpack_binary(
            bucket["shingles"].combine_chunks(), np.uint32
        )
        codes, _ = factorize(shingles)
        totals = np.bincount(
            codes, unpack_binary(bucket["counts"].combine_chunks(), np.uint16)[0]
        )
        levels = np.ceil(4 * np.log2(totals)).astype(np.uint8)
        return bucket.select(["sender", "bucket"]).append_column(
            "levels", pack_binary(levels[codes], offsets)
        )

    def build_chunk_profiles(chunk: pa.Table, chunk_levels: pa.Table) -> pa.Table:
        hashes, offsets, keys = shingle_chunk(chunk)
        levels = np.frombuffer(
            b"".join(chunk_levels.sort_by("bucket")["levels"].to_pylist()), np.uint8
        )
        levels = levels[np.unique(keys, return_inverse=True)[1]]
        chunk_docs = zip(
            chunk["doc_id"].to_pylist(),
            np.split(hashes, offsets[1:-1]),
            np.split(levels, offsets[1:-1]),
        )
        return pa.Table.from_pylist(
            [_build_profile(*document, similarity) for document in chunk_docs],
            _PROFILE_SCHEMA,
        )

    def group_by_chunk():
        chunk = (
            pmod(xxhash64("doc_id", "text"), lit(num_chunks)).cast("int").alias("chunk")
        )
        return texts.select(
            chunk, *(col(name).alias(name) for name in texts.columns)
        ).groupBy("chunk")

    partial_counts = group_by_chunk().applyInArrow(
        count_shingles, "sender int, bucket int, shingles binary, counts binary"
    )
    frequency_levels = partial_counts.groupBy("bucket").applyInArrow(
        compute_frequency_levels, "sender int, bucket int, levels binary"
    )
    return (
        group_by_chunk()
        .cogroup(frequency_levels.groupBy("sender"))
        .applyInArrow(build_chunk_profiles, from_arrow_schema(_PROFILE_SCHEMA))
    )


def _build_profile(
    doc_id: int, hashes: np.ndarray, levels: np.ndarray, similarity: SimilarityConfig
) -> dict:
    """Build one :func:`profiles` row from ascending hashes and their frequency levels (0 means unique to this row)."""
    size, is_shared = len(hashes), levels > 0
    shared = hashes[is_shared]
    prefix_length = len(shared) - ceil(similarity.ratio * size) + 1
    if not size or prefix_length < 1:
        return {"doc_id": doc_id, "size": size}
    sort_keys = [
        levels[is_shared],
        *(mix64(shared + np.uint64(order)) for order in range(1, similarity.orders)),
    ]
    return {
        "doc_id": doc_id,
        "size": size,
        "digest": np.array([hashes.sum(), mix64(hashes).sum()]).tobytes(),
        "novelty": 1 - len(shared) / size,
        "prefixes": [
            shared[np.argsort(key, kind="stable")[:prefix_length]].view(np.int64)
            for key in sort_keys
        ],
        "shared": shared.view(np.int64),
    }
