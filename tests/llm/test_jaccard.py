"""Tests for the Jaccard similarity join on word shingles."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from ebbflow.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from ebbflow.llm.shingles import SimilarityConfig, profiles
from tests.comparing import to_multiset
from tests.llm.corpus import (
    brute_force_components,
    documents,
    with_clashing_columns,
    words,
)


def make_near_duplicates() -> dict[int, str]:
    """Generate texts on both sides of any threshold: edit chains, variants of an omitted original, and duplicates."""
    random, texts = Random(1), []

    def replace_random_words(text: list[str], num_edits: int) -> list[str]:
        edit_positions = set(random.sample(range(len(text)), num_edits))
        return [
            words(random, 1)[0] if index in edit_positions else word
            for index, word in enumerate(text)
        ]

    shared_prefix = words(random, 40)
    for length in (3, 8, 30, 100, 300):
        text = words(random, length)
        for _ in range(8):
            texts += [text, shared_prefix + text, text[random.randrange(3) :]]
            text = replace_random_words(text, 1 + length // 100)
    texts += [
        replace_random_words(text[:120], random.randint(1, 3)) for _ in range(120)
    ]
    random.shuffle(texts)
    return {id_: " ".join(text) for id_, text in enumerate(texts)}


def brute_force(
    texts: dict[int, str], config: SimilarityConfig
) -> tuple[dict[int, frozenset], set[tuple[int, int]]]:
    shingles = {}
    for id_, text in texts.items():
        tokens = text.encode().lower().split()
        starts = range(max(len(tokens) - config.words + 1, bool(tokens)))
        shingles[id_] = frozenset(
            tuple(tokens[start : start + config.words]) for start in starts
        )
    pairs = combinations(sorted(shingles, reverse=True), 2)
    return shingles, {
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= config.ratio * len(shingles[a] | shingles[b])
        > 0
    }


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [(SimilarityConfig(3, 0.9), 12), (SimilarityConfig(), 512)],
)
def test_clusters_match_brute_force(spark, similarity, block_sets):
    texts = make_near_duplicates()
    shingles, edges = brute_force(texts, similarity)
    result = cluster_near_duplicates(
        documents(spark, list(texts.items())), similarity, block_sets
    )
    assert to_multiset(result) == {
        (id_, len(shingles[id_]), label): 1
        for id_, label in brute_force_components(list(shingles), edges).items()
    }


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark):
    texts = make_near_duplicates()
    similarity = SimilarityConfig(2, 0.7, orders=4)
    shingles, edges = brute_force(texts, similarity)
    canonical_ids = {
        id_: min(other for other in shingles if shingles[other] == shingle_set)
        for id_, shingle_set in shingles.items()
    }
    expected = {
        (a, b, False)
        for a, b in edges
        if canonical_ids[a] == a and canonical_ids[b] == b
    }
    expected |= {
        (id_, canonical_id, True)
        for id_, canonical_id in canonical_ids.items()
        if id_ != canonical_id
    }
    result = find_similar_pairs(
        documents(spark, list(texts.items())), similarity, block_sets=25
    )
    assert to_multiset(result) == dict.fromkeys(expected, 1)


def test_extra_orderings_prune_candidates_without_false_negatives(spark):
    texts = make_near_duplicates()
    similarity = SimilarityConfig(3, 0.9)
    doc_profiles = (
        profiles(documents(spark, list(texts.items())), similarity, chunk_bytes=10_000)
        .dropna()
        .collect()
    )
    pairs = list(combinations(sorted(doc_profiles, reverse=True), 2))
    candidates_by_order = [
        {
            (a.doc_id, b.doc_id)
            for a, b in pairs
            if set(a.prefixes[order]) & set(b.prefixes[order])
        }
        for order in range(similarity.orders)
    ]
    assert (
        brute_force(texts, similarity)[1]
        <= set.intersection(*candidates_by_order)
        < candidates_by_order[0]
    )


def test_texts_with_same_id_are_distributed_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = documents(spark, [(7, text) for text in make_near_duplicates().values()])
    row_counts = to_multiset(
        profiles(docs, SimilarityConfig(), chunk_bytes=10_000).select(
            spark_partition_id()
        )
    )
    assert (
        row_counts.total() == len(make_near_duplicates())
        and max(row_counts.values()) < 0.6 * row_counts.total()
    )


EDGE_CASE_ROWS = [
    ((1, "One  two"), 1, 1),
    ((2, "\tone\nTWO "), 1, 1),
    ((2, "\tone\nTWO "), 1, 1),
    ((3, "one two two"), 1, 3),
    ((4, "Été"), 1, 4),
    ((5, "été"), 1, 5),
    ((6, None), 0, 6),
    ((7, ""), 0, 7),
    ((8, ""), 0, 8),
    ((9, " \n"), 0, 9),
    # Four of five shingles are shared, so the similarity is exactly at the threshold.
    ((10, "a b c d e f g h"), 4, 10),
    ((11, "a b c d e f g h i"), 5, 10),
    ((12, "x " * 1000), 1, 12),
    # All three share their first 50,000 words, but the third still falls below the threshold.
    ((13, " ".join(map(str, range(60_000)))), 59_996, 13),
    ((14, " ".join(map(str, range(55_000)))), 54_996, 13),
    ((15, " ".join(map(str, [*range(50_000), *range(-15_000, 0)]))), 64_996, 15),
]


def test_handles_edge_cases_and_extra_columns(spark):
    null_id_row = (None, "one two")
    docs = with_clashing_columns(
        documents(spark, [null_id_row, *(row for row, *_ in EDGE_CASE_ROWS)])
    )
    assert to_multiset(cluster_near_duplicates(docs)) == {
        (row[0], size, label): 1 for row, size, label in EDGE_CASE_ROWS
    }
    expected = [
        null_id_row,
        *(row for row, _, label in EDGE_CASE_ROWS if row[0] == label),
    ]
    extra_values = docs.first()[2:]
    assert to_multiset(drop_near_duplicates(docs.union(docs))) == Counter(
        (*row, *extra_values) for row in expected
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
