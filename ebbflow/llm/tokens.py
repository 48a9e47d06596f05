"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from ebbflow.llm.arrays import (
    TokenizedTexts,
    iter_slices,
    factorize,
    lengths_to_offsets,
    pack_binary,
    positions_within_runs,
    unpack_binary,
)

ID_TYPE = "<u4"

_SLICE_BYTES = 2 << 20
_MAX_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 500

# Covers every kind of whitespace, between words that a tokenizer might merge or encode differently by position.
_PROBE_TEXT = " One two\tthe\nend. \r\n 3\v's\fé  a"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of ``capacity`` tokens plus any remainder.

    Each piece has a ``doc_id``, an index (``piece``), a token offset (``start``), a ``length`` and
    ``ids`` packed as little-endian unsigned 32-bit integers. A null or empty text yields only the
    end id. Rows are not deduplicated. The tokenizer file is read on the driver and broadcast to
    the executors.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = BatchEncoder(broadcast.value["json"])
        for batch in batches:
            for text_slice in iter_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = broadcast.value["encoder"].encode(
                    batch["text"][text_slice]
                )
                yield _split_into_pieces(
                    batch["doc_id"][text_slice],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    capacity,
                )
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class BatchEncoder:
    """A batch tokenizer with a per-word cache.

    If the tokenizer discards whitespace, texts can be encoded word by word. Words repeat often, so
    each is encoded once and cached by its 64-bit hash. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = _MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self.by_word = np.array_equal(
            self._encode_whole([_PROBE_TEXT])[0],
            self._encode_whole(_PROBE_TEXT.split())[0],
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the per-text offsets into it."""
        if not self.by_word:
            return self._encode_whole(texts.to_pylist())
        if len(self._hashes) > self._remembered_words:
            self._forget()
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        codes, unique_indices = factorize(hashes)
        hash_order = np.argsort(hashes[unique_indices])
        cache_rows = np.empty(len(unique_indices), np.int64)
        cache_rows[hash_order] = self._recall(
            words, unique_indices[hash_order], hashes[unique_indices[hash_order]]
        )
        ids, word_offsets = unpack_binary(
            self._ids.take(cache_rows).take(codes), ID_TYPE
        )
        return ids, word_offsets[words.offsets]

    def _forget(self) -> None:
        self._hashes, self._rows, self._ids = (
            np.empty(0, np.uint64),
            np.empty(0, np.int32),
            pa.array([], pa.binary()),
        )

    def _recall(
        self, words: TokenizedTexts, word_indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the cache rows of the given distinct words, encoding any misses. Hashes must be sorted ascending."""
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = positions == np.searchsorted(self._hashes, hashes, side="right")
        data = words.data.tobytes()
        spans = zip(
            words.starts[word_indices[is_miss]].tolist(),
            words.lengths[word_indices[is_miss]].tolist(),
        )
        new_words = (data[start : start + length].decode() for start, length in spans)
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._rows = np.insert(
            self._rows, positions[is_miss], len(self._ids) + np.arange(is_miss.sum())
        )
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode_words, batched(new_words, _WORDS_PER_CALL))]
        )
        return self._rows[np.searchsorted(self._hashes, hashes)]

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return pack_binary(
            np.array(encoding.ids, ID_TYPE),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = positions_within_runs(piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pack_binary(ids, lengths_to_offsets(lengths)),
        }
    )
