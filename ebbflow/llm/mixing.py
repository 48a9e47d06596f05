"""Mix sources to target weights using systematic sampling.

Within a source, documents occupy consecutive intervals whose lengths are their expected copy counts.
The intervals are shifted by a single random offset, and a document is sampled once for each integer
in its interval, so its copy count is the expected value rounded up or down. Because documents are
sorted by size, a source's sampled word count differs from its target by less than its largest document.

Only built-in Spark functions are used, and a source is never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ebbflow.operators.joins import lookup_join
from ebbflow.operators.ranking import with_preceding_sum
from ebbflow.sources.folders import ScratchSpace

MAX_REPEATS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Expected copy counts are summed in fixed point so that the sums do not depend on partitioning.
_FRACTION_BITS = 24


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    ranked = with_preceding_sum(
        sources, [], ["unnamed", "source"], lit(1), ScratchSpace(docs.sparkSession)
    )
    weight = lit([float(value) for value in weight_cycle])[
        (col("ahead") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document (``doc_id``, ``source``, ``text``) to sample.

    A budget of ``share`` times the total word count is allocated by ``weights`` (``source``,
    ``weight``). Each source is capped at ``max_repeats`` times its own word count, and the excess
    is redistributed by weight. The output also includes the document's ``size`` in words, its
    source's ``source_size`` and ``target``, and the sampled word count ``taken``. The plan is
    deterministic for the same rows and seed, even when sizes tie.

    A null source is treated like any other. Sources without a positive weight and null or blank
    texts get no copies. Rows with the same id (including null), source and text share one plan row,
    with their count in ``rows``; ``copies`` applies to each of them. Empty input gives empty output.
    """
    scratch = ScratchSpace(docs.sparkSession)
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", _lot(seed).alias("lot"), word_count.alias("size")
    )
    deduplicated = doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    documents = scratch.keep(
        deduplicated.withColumn("words", col("size") * col("rows"))
    )

    source_sizes = documents.groupBy("source").agg(F.sum("words").alias("source_size"))
    positive_weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = scratch.keep(
        lookup_join(
            source_sizes, positive_weights, ["source"], nulls_match=True
        ).fillna({"weight": 0.0})
    )
    targets = _with_targets(sources, share, max_repeats).drop("weight")

    expected_copies = F.round(
        try_divide("target", "source_size") * (1 << _FRACTION_BITS)
    ).cast("long")
    with_expected = lookup_join(
        documents, targets, ["source"], "inner", nulls_match=True
    ).withColumn("expected", when(col("size") > 0, expected_copies).otherwise(0))
    with_offsets = with_preceding_sum(
        with_expected, ["source"], ["words", "lot", "doc_id"], col("expected"), scratch
    )

    start = col("ahead") + pmod(xxhash64(lit(seed), "source"), lit(1 << _FRACTION_BITS))
    copies = shiftright(start + col("expected"), _FRACTION_BITS) - shiftright(
        start, _FRACTION_BITS
    )
    plan = with_offsets.withColumns(
        {"copies": copies.cast("int"), "taken": copies * col("words")}
    )
    return plan.select(
        "doc_id",
        "source",
        "lot",
        "rows",
        "size",
        "source_size",
        "target",
        "copies",
        "taken",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unmodified, once per copy assigned by :func:`plan_mix`."""
    plan = plan_mix(docs, weights, share, max_repeats, seed).where("copies > 0")
    join_keys = ["doc_id", "source", "lot"]
    rows = docs.select(
        struct("*").alias("row"), "doc_id", "source", _lot(seed).alias("lot")
    )
    sampled = lookup_join(
        rows, plan.select(*join_keys, "copies"), join_keys, "inner", nulls_match=True
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _lot(seed: int) -> Column:
    """Return a seeded hash of the document, used as a reproducible random key."""
    return xxhash64(lit(seed), "doc_id", "text")


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The words per unit of weight increase until the uncapped sources use up the remaining budget.
    """
    max_words = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        updated = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if updated is None or updated <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, col("weight") * words_per_weight)
            )
        words_per_weight = updated
