"""Language identification with support for multilingual texts.

Each language is modelled as a distribution over byte trigrams, counted by Spark over all labelled
texts. Each text is modelled as a mixture in which every short span is drawn from one language, with
the likelihood of its trigrams. Expectation-maximisation (EM) estimates the mixture weights.
Languages are added in descending order of weight as long as each improves the log likelihood by
more than a penalty, so a few loanwords do not make a text multilingual. An additional uniform
background component absorbs text that matches none of the trained languages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, make_valid_utf8, struct

from ebbflow.llm.arrays import (
    to_byte_buffer,
    iter_slices,
    lengths_to_offsets,
    positions_within_runs,
)
from ebbflow.llm.texts import map_text_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS = 16
_SPAN_TRIGRAMS = 24
_SMOOTHING = 0.01
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages`` and the log likelihoods of their hashed trigrams (256 kB per language).

    An additional language must improve a text's log likelihood by ``penalty`` times its log trigram count.
    """

    languages: list[str]
    log_likelihoods: np.ndarray
    penalty: float = 4.0

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Fit the model by counting ``text`` trigrams per ``lang``. Rows missing either value are ignored.

        The model is sent to every task, so more than ``MAX_LANGUAGES`` labels raise a ``ValueError``.
        """
        labelled = docs.select("lang", make_valid_utf8("text").alias("text")).where(
            "lang IS NOT NULL AND text != ''"
        )
        partial_counts = labelled.mapInArrow(
            _count_trigrams, "lang string, bucket int, count long"
        )
        totals = partial_counts.groupBy("lang", "bucket").agg(
            F.sum("count").alias("count")
        )
        histograms = totals.groupBy("lang").agg(
            collect_list(struct("bucket", "count")).alias("seen")
        )
        histograms = histograms.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
        if len(histograms) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has more than {MAX_LANGUAGES} values, which cannot all be languages"
            )

        languages = histograms["lang"].to_pylist()
        counts = np.full((len(languages) + 1, 1 << _BUCKET_BITS), _SMOOTHING)
        for lang_counts, observed in zip(counts, histograms["seen"]):
            lang_counts[
                observed.values.field("bucket").to_numpy()
            ] += observed.values.field("count").to_numpy()
        return cls(
            languages,
            np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the primary language ``lang``, its ``score``, and the per-language ``shares``.

        The score, from 0 to 1, is the primary language's share of the text times the probability
        that this share does not belong to a language excluded from the mixture. The ``und`` share
        is text that matches no language. Null texts and texts without letters get ``und`` with a
        score of 0, as does every text if the model has no languages. Texts are never truncated,
        and ties are broken by language name.
        """
        return map_text_batches(
            self.mixtures,
            "struct<lang: string, score: double, shares: map<string, double>>",
            text,
        )

    def mixtures(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`identify` for one Arrow batch of texts."""
        buckets, offsets = _hash_trigrams(texts)
        trigram_counts = np.diff(offsets)
        span_counts = -(-trigram_counts // _SPAN_TRIGRAMS)
        starts = np.repeat(
            offsets[:-1], span_counts
        ) + _SPAN_TRIGRAMS * positions_within_runs(span_counts)
        log_probs = np.array(
            [
                np.add.reduceat(table.take(buckets), starts)
                for table in self.log_likelihoods
            ],
            np.float64,
        )
        spans = SpanLikelihoods(
            np.exp(log_probs - log_probs.max(axis=0)).clip(1e-100), span_counts
        )
        weights = spans.best_mixture(self.penalty * np.log1p(trigram_counts))

        names = pa.array([*self.languages, UNDETERMINED])
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        primary = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            # If only the background component was selected, fall back to the most likely language, with zero weight.
            most_likely = np.add.reduceat(log_probs[:-1], spans.firsts, axis=1).argmax(
                axis=0
            )
            primary[has_letter] = np.where(
                weights[:-1].any(axis=0), weights[:-1].argmax(axis=0), most_likely
            )[has_letter]
            score[has_letter] = (
                weights[primary, np.arange(len(texts))]
                * spans.certainty(weights, primary)
            )[has_letter]

        text_indices, components = np.nonzero((weights * has_letter).T)
        map_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        weight_maps = pa.MapArray.from_arrays(
            map_offsets, names.take(components), weights[components, text_indices]
        )
        return pa.StructArray.from_arrays(
            [names.take(primary), score.clip(0, 1), weight_maps],
            ["lang", "score", "shares"],
        )


class SpanLikelihoods:
    """``likelihoods[component, span]`` for a batch of texts. ``counts`` holds the spans per text (at least one)."""

    def __init__(self, likelihoods: np.ndarray, counts: np.ndarray):
        self.likelihoods = likelihoods
        self.counts = counts
        self.firsts = lengths_to_offsets(counts)[:-1]

    def best_mixture(self, penalties: np.ndarray) -> np.ndarray:
        """Return mixture ``weights[component, text]`` chosen by greedy forward selection.

        Components are added while the log likelihood gain exceeds the text's penalty. The rest get weight 0.
        """
        num_components = len(self.likelihoods)
        active = np.arange(len(self.counts))
        ranking = np.argsort(
            -self.estimate(np.ones((num_components, len(active)))),
            axis=0,
            kind="stable",
        )
        best_weights = np.zeros((num_components, len(active)))
        best_weights[ranking[0], active] = 1
        spans = self
        for candidates in ranking[1:]:
            component_mask = best_weights[:, active] > 0
            component_mask[candidates[active], np.arange(len(active))] = True
            weights = spans.estimate(component_mask)
            improved = (
                spans.log_likelihood(weights)
                - spans.log_likelihood(best_weights[:, active])
                > penalties[active]
            )
            if not improved.any():
                break
            spans = spans.of(improved)
            active = active[improved]
            best_weights[:, active] = weights[:, improved]
        return best_weights

    def estimate(self, component_mask: np.ndarray) -> np.ndarray:
        """Estimate weights for the components in ``component_mask`` using EM. Convergence is checked per text."""
        weights = component_mask / component_mask.sum(axis=0)
        spans, active = self, np.arange(len(self.counts))
        for _ in range(_MAX_ITERATIONS):
            updated = (
                np.add.reduceat(spans.origins(weights[:, active]), spans.firsts, axis=1)
                / spans.counts
            )
            unconverged = np.abs(updated - weights[:, active]).max(axis=0) > _TOLERANCE
            weights[:, active] = updated
            if not unconverged.any():
                break
            spans = spans.of(unconverged)
            active = active[unconverged]
        return weights

    def origins(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability (responsibility) of each component for each span."""
        joint = self._joint(weights)
        return joint / joint.sum(axis=0)

    def log_likelihood(self, weights: np.ndarray) -> np.ndarray:
        """Return the log likelihood of each text under its mixture, up to a per-text constant."""
        return np.add.reduceat(np.log(self._joint(weights).sum(axis=0)), self.firsts)

    def certainty(self, weights: np.ndarray, primary: np.ndarray) -> np.ndarray:
        """Return the probability that the spans attributed to ``primary`` are not from a zero-weight component."""
        responsibilities = np.take_along_axis(
            self.origins(weights), np.repeat(primary, self.counts)[None], axis=0
        )
        log_probs = np.add.reduceat(
            responsibilities * np.log(self.likelihoods), self.firsts, axis=1
        )
        odds = np.exp(
            (log_probs - np.take_along_axis(log_probs, primary[None], axis=0)).clip(
                max=100
            )
        )
        return 1 / (1 + (odds * (weights == 0)).sum(axis=0))

    def of(self, text_mask: np.ndarray) -> SpanLikelihoods:
        """Return the spans of the texts selected by ``text_mask``."""
        return SpanLikelihoods(
            self.likelihoods.compress(np.repeat(text_mask, self.counts), axis=1),
            self.counts[text_mask],
        )

    def _joint(self, weights: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(weights, self.counts, axis=1)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram hash buckets of the lowercased, space-padded texts, and the per-text offsets."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts), b"  ", b" ")
    # The last two trigrams of each text extend into the leading spaces of the next.
    padded = np.concatenate([data, np.full(3, ord(" "), np.uint8)])
    trigrams = np.ndarray(len(data), "<u4", padded, strides=(1,)) & np.uint32(0xFFFFFF)
    return (trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)).astype(
        np.intp
    ), offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_slices(texts, _SLICE_BYTES):
                counts[language] += np.bincount(
                    _hash_trigrams(texts[text_slice])[0], minlength=1 << _BUCKET_BITS
                )
    for language, lang_counts in counts.items():
        buckets = np.flatnonzero(lang_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": lang_counts[buckets],
            }
        )
