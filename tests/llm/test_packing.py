"""Tests for tokenization and best-fit packing."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ebbflow.llm.packing import (
    FreeSpaceIndex,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from ebbflow.llm.production import get_tokenizer_path
from ebbflow.llm.tokens import BatchEncoder
from tests.llm.corpus import documents, prose, with_clashing_columns

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's  ΟΔΟΣ İ",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}e",
    "a\N{NO-BREAK SPACE}b \N{EM SPACE} c\x1fd\x00",
    "<|endoftext|> x<|ENDOFTEXT|>",
    "字" * 99,
]


def assert_gapless(pieces: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_free_space_index_matches_linear_scan(capacity):
    random = Random(capacity)
    index = FreeSpaceIndex(capacity)
    free_space = []
    for length in [random.randint(1, capacity) for _ in range(600)]:
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if best_fit == capacity:
            free_space.append(capacity)
        sequence_id, offset = index.place(length)
        assert free_space[sequence_id] == best_fit == capacity - offset
        free_space[sequence_id] -= length


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(name, by_word):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = BatchEncoder(tokenizer_json, remembered_words=700)
    assert encoder.by_word == by_word
    for texts in [
        [""],
        *([prose(Random(seed), 900), *EDGE_CASE_TEXTS] for seed in range(4)),
    ]:
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_sharded_packing_is_near_optimal_and_deterministic(spark):
    random = Random(2)
    rows = [(id_, 0, min(ceil(random.expovariate(1 / 25)), 128)) for id_ in range(4000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = pack_best_fit(with_clashing_columns(pieces), 128, shards=4).collect()
    assert sorted(piece[:3] for piece in packed) == rows
    assert assert_gapless(packed, 128) <= sum(length for *_, length in rows) / 128 + 4
    assert sorted(
        pack_best_fit(
            with_clashing_columns(pieces.repartition(3)), 128, shards=4
        ).collect()
    ) == sorted(packed)


def test_packing_preserves_tokens_of_edge_case_documents(spark):
    texts = [*EDGE_CASE_TEXTS, None, "a " * 63, "a " * 64, prose(Random(3), 20_000)]
    rows = [*enumerate(texts), (2, texts[2]), (None, "nameless")]
    pieces = pack_documents(
        with_clashing_columns(documents(spark, rows)),
        get_tokenizer_path(),
        64,
        end_id=1,
    ).collect()
    assert_gapless(pieces, 64)

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for id_, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (id_, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert (
        Counter(
            (*piece[:3], *np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
        )
        == expected
    )
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_pieces_with_null_or_duplicate_doc_ids_are_distributed_across_shards(spark):
    pieces = spark.range(1200).selectExpr(
        "nullif(id % 2, 0) AS doc_id", "0 AS piece", "9L AS length", "id AS `a.b`"
    )
    shard_sizes = Counter(
        piece.sequence_id % 4
        for piece in pack_best_fit(pieces, 128, shards=4).collect()
    )
    assert shard_sizes.total() == 1200 and max(shard_sizes.values()) < 400


def test_sequences_contain_piece_token_ids_at_their_offsets(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, prose(Random(4), 300)]),
        (None, "nameless"),
        (None, "nameless"),
    ]
    pieces = pack_documents(documents(spark, rows), get_tokenizer_path(), 64, end_id=1)
    actual = Counter()
    for sequence in assemble_sequences(pieces).collect():
        offsets, lengths, *_ = zip(*sequence.pieces)
        assert [*offsets, sequence.length] == [0, *accumulate(lengths)]
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 64
        for offset, length, id_, piece in sequence.pieces:
            actual[id_, piece, sequence.ids[4 * offset : 4 * (offset + length)]] += 1
    assert actual == Counter(
        (piece.doc_id, piece.piece, piece.ids) for piece in pieces.collect()
    )


def test_handles_empty_input(spark):
    pieces = pack_documents(documents(spark, []), get_tokenizer_path(), 64, end_id=1)
    assert pieces.isEmpty() and assemble_sequences(pieces).isEmpty()
