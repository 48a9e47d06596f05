"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Pieces are hash-partitioned into shards, which therefore have the same length
distribution, so sharding costs about one partially filled sequence per shard. Spark sorts each shard
by descending length, and a segment tree finds the best-fitting open sequence as pieces are streamed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import AtomicType, LongType, StructField, StructType

from ebbflow.llm.texts import measure_corpus_size
from ebbflow.llm.tokens import tokenize_into_pieces

PIECES_PER_SHARD = 25_000


class FreeSpaceIndex:
    """A segment tree that indexes open sequences by their free space.

    Leaf ``r`` is set if any sequence has exactly ``r`` tokens free, and an internal node is set if
    any leaf below it is. Placing a piece takes O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [False] * (2 * self._leaves)
        self._with_room = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting sequence, or a new one if none fits. Return ``(sequence, offset)``."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into a sequence of {self._capacity}"
            )
        if free_space := self._tightest(length):
            sequence = self._with_room[free_space].pop()
            self._update(free_space)
        else:
            sequence = self._opened
            free_space = self._capacity
            self._opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence)
            self._update(free_space - length)
        return sequence, self._capacity - free_space

    def _tightest(self, length: int) -> int | None:
        """Return the smallest free space of at least ``length``, or ``None`` if there is none.

        Ascend until a subtree to the right contains a set leaf, then descend to its leftmost one.
        """
        node = self._leaves + length
        while not self._tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._tree[2 * node])
        return node - self._leaves

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = bool(self._with_room[free_space])
        while node := node // 2:
            self._tree[node] = self._tree[2 * node] or self._tree[2 * node + 1]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and pack the resulting pieces into sequences.

    Runs :func:`~ebbflow.llm.tokens.tokenize_into_pieces` followed by :func:`pack_best_fit`. A null
    or empty text yields a single ``end_id`` token, and a long text spans as many sequences as needed.
    Every row is packed, including duplicates and rows with a null id. Empty input gives empty output.
    """
    return pack_best_fit(
        tokenize_into_pieces(docs, tokenizer_path, capacity, end_id),
        capacity,
        estimate_num_shards(docs, capacity),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per ``sequence_id``, with its ``length`` and token ``ids``.

    The ``pieces`` column lists each piece's ``offset``, ``length``, ``doc_id`` and ``piece`` in order,
    as needed to build an attention mask. Sequences are not padded, and their capacity bounds the group size.
    """
    metadata_cols = ("offset", "length", "doc_id", "piece")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct(*metadata_cols, "ids"))).alias("parts"),
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def estimate_num_shards(
    docs: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> int:
    """Estimate the shard count before tokenizing, using the byte count as an upper bound on the token count."""
    num_rows, num_bytes = measure_corpus_size(docs)
    return max(1, ceil((num_rows + num_bytes / capacity) / pieces_per_shard))


def pack_best_fit(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are filled contiguously from offset 0. Length ties are broken by id and piece number,
    so results are deterministic. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    other columns pass through. The shard key hashes all atomic columns to avoid skew from null or
    heavily duplicated ids.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(
        [
            *pieces.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_by_shard = defaultdict(lambda: FreeSpaceIndex(capacity))
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["row"])
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), rows["length"].to_pylist()
            ):
                sequence, offset = index_by_shard[shard].place(length)
                sequence_ids.append(sequence * shards + shard)
                offsets.append(offset)
            rows = rows.append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            yield rows.append_column("offset", pa.array(offsets, pa.int64()))

    row_hash = xxhash64(
        *(
            col("row")[field.name]
            for field in pieces.schema
            if isinstance(field.dataType, AtomicType)
        )
    )
    shard = pmod(row_hash, lit(shards)).cast("int")
    sharded = (
        pieces.select(struct("*").alias("row"))
        .withColumn("shard", shard)
        .repartitionById(shards, "shard")
    )
    return sharded.sortWithinPartitions(
        desc("row.length"), "row.doc_id", "row.piece", "row"
    ).mapInArrow(pack_partition, schema)
