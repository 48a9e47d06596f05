"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as its own embedding next to the sum of those of its character n-grams,
so unseen forms of a known insult are recognised. Texts are read in overlapping windows of words,
and a text is as toxic as its worst window: one bad passage counts wherever it stands. Labels are
given for whole texts, so training too looks at each text's worst window, chosen anew in every pass.

The network is fitted on a bounded sample. Scoring is one scan of the corpus without any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ebbflow.llm import recurrent
from ebbflow.llm.arrays import (
    SlidingWindows,
    TokenizedTexts,
    read_uint64,
    iter_slices,
    factorize,
    lengths_to_offsets,
    positions_within_runs,
)
from ebbflow.llm.learning import (
    Adam,
    TrainingSample,
    Weights,
    iter_minibatches,
    random_weights,
    sigmoid,
)
from ebbflow.llm.texts import map_text_batches

WINDOW_WORDS = 64
OVERLAP_WORDS = 8

_FEATURE_KINDS = ("words", "characters")
_NGRAM_BYTES = 5
_EMBEDDING_SIZE = 4
_MIN_DOC_FREQUENCY = 3
_WINDOWS_PER_BATCH = 256
_TEXTS_PER_STEP = 64
_SLICE_BYTES = 1 << 20

# Far more than single precision can be off by in a window's log odds.
_MARGIN = 1e-4

# Which bytes belong to words: ASCII letters and digits, and all of any other character.
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])


class _TextFeatures:
    """Texts as windows of numbered words, with the features of each distinct word by kind: keys and offsets."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts.of(pc.utf8_lower(texts), _IS_WORD_BYTE)
        hashes = words.hashes()
        self.numbers, examples = factorize(hashes)
        self.offsets = words.offsets
        self.distinct = len(examples)
        self.windows = SlidingWindows.over(words.offsets, WINDOW_WORDS, OVERLAP_WORDS)

        # The n-grams of a word take in a blank on either side.
        starts = words.starts[examples] - 1
        lengths = words.lengths[examples] + 2
        counts = np.maximum(lengths - _NGRAM_BYTES + 1, 1)
        blanked = np.where(_IS_WORD_BYTE[words.data], words.data, np.uint8(ord(" ")))
        widths = np.repeat(np.minimum(lengths, _NGRAM_BYTES), counts)
        grams = read_uint64(
            blanked, np.repeat(starts, counts) + positions_within_runs(counts), widths
        )
        self.features = {
            "words": (hashes[examples], np.arange(self.distinct + 1)),
            "characters": (grams, lengths_to_offsets(counts)),
        }
        self._data = blanked
        self._spans = np.column_stack([starts, starts + lengths])

    def contents(self, windows: np.ndarray | slice) -> np.ndarray:
        """The word numbers of some windows, a column for each. Padding has the number after the last word's."""
        return self.windows.contents(self.numbers, windows, self.distinct)

    def spelled(self, window: int) -> str:
        """A window as a text of its own."""
        spans = self._spans[
            self.numbers[self.windows.starts[window] : self.windows.ends[window]]
        ]
        return b"".join(
            self._data.data[start:end] for start, end in spans.tolist()
        ).decode()

    def texts_per_feature(
        self, kind: str, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The distinct features of a kind, and for each how many texts with label 0 and with label 1 have it."""
        keys, offsets = self.features[kind]
        features, examples = factorize(keys)
        counts = np.diff(offsets)[self.numbers]
        owners = np.repeat(
            np.repeat(np.arange(len(labels)), np.diff(self.offsets)), counts
        )
        met = features[
            np.repeat(offsets[self.numbers], counts) + positions_within_runs(counts)
        ].astype(np.int64)
        pairs = np.sort(met * len(labels) + owners)
        met, owners = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(labels))
        by_label = np.bincount(
            2 * met + labels[owners].astype(np.int64), minlength=2 * len(examples)
        )
        return keys[examples], by_label.reshape(-1, 2)


@dataclass(frozen=True)
class ToxicityModel:
    """The known words and character n-grams, and the network's weights. The sample's bounds limit their size."""

    vocabularies: dict[str, np.ndarray]
    weights: Weights

    @classmethod
    def fit(
        cls,
        sample: TrainingSample,
        hidden: int = 8,
        passes: int = 3,
        steps: int = 80,
        seed: int = 0,
    ) -> ToxicityModel:
        """Learn from whole texts, where label 1 means toxic, in ``passes`` of so many ``steps``.

        Embeddings do not start from nothing: their first component is the evidence that the
        feature's counts give for toxicity. Without any text to learn from, every text scores 0.5.
        """
        random = np.random.default_rng(seed)
        readings = [
            _TextFeatures(sample.texts[part])
            for part in iter_slices(sample.texts, _SLICE_BYTES)
        ]
        weights = recurrent.init_weights(random, 2 * _EMBEDDING_SIZE, hidden)
        rates = dict.fromkeys(weights, 0.03)
        vocabularies = {}
        for kind in _FEATURE_KINDS:
            vocabularies[kind], evidence = _compute_feature_log_ratios(
                readings, kind, sample.labels
            )
            # The last row stands for everything unknown.
            weights[kind] = random_weights(
                random, 0.01, len(evidence) + 1, _EMBEDDING_SIZE
            )
            weights[kind][:-1, 0] += evidence
            rates[kind] = 0.001

        model = cls(vocabularies, weights)
        optimiser = Adam(weights, rates, passes * steps)
        for done in range(passes if readings else 0):
            worst = pa.concat_arrays(
                [
                    model._worst_windows(reading, trained=done > 0)
                    for reading in readings
                ]
            )
            for chosen in iter_minibatches(random, len(worst), _TEXTS_PER_STEP, steps):
                optimiser.step(
                    model.gradients(worst.take(chosen), sample.labels[chosen])
                )
        weights["bias"] += sample.odds_shift
        return model

    def score(self, text: Column | str) -> Column:
        """The probability that a text is toxic, from all its words and nothing else.

        It is never null: a null text scores like one without words. Equal texts score alike, and
        texts of any length are read to their end.
        """
        return map_text_batches(self.probabilities, "double", text)

    def worst_passage(self, text: Column | str) -> Column:
        """The words of the window that decides a text's :meth:`score`, in lower case. Empty if it has no words."""

        def passages(texts: pa.Array) -> pa.Array:
            windows = self._worst_windows(_TextFeatures(texts), trained=True)
            return pc.ascii_trim_whitespace(pc.replace_substring(windows, "  ", " "))

        return map_text_batches(passages, "string", text)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """:meth:`score` for the texts of one task.

        In single precision, rounding depends on a window's place among the others. So that only
        rules windows out, and those that may be their text's worst are read again in double precision.
        """
        reading = _TextFeatures(texts)
        embedded = self._embedded(reading)
        offsets = reading.windows.offsets
        rough = self._window_logits(reading, embedded, np.arange(offsets[-1]))
        worst = np.repeat(np.maximum.reduceat(rough, offsets[:-1]), np.diff(offsets))
        close = np.flatnonzero(rough >= worst - _MARGIN)
        logits = self._window_logits(reading, embedded.astype(np.float64), close)
        return pa.array(
            sigmoid(np.maximum.reduceat(logits, np.searchsorted(close, offsets[:-1])))
        )

    def gradients(self, windows: pa.Array, labels: np.ndarray) -> Weights:
        """The gradients of the mean cross-entropy on texts of one window each."""
        reading = _TextFeatures(windows)
        contents = reading.contents(slice(None))
        seen = self._pass(self._embedded(reading), contents)
        gradients, of_inputs = seen.gradients(
            (sigmoid(seen.logits) - labels) / len(labels)
        )
        of_words = _scatter_add(
            of_inputs.mT.reshape(contents.size, -1),
            contents.ravel(),
            reading.distinct + 1,
        )
        for kind, of_part in zip(_FEATURE_KINDS, np.hsplit(of_words[:-1], 2)):
            of_features = np.repeat(of_part, np.diff(reading.features[kind][1]), axis=0)
            gradients[kind] = _scatter_add(
                of_features, self._rows(reading, kind), len(self.weights[kind])
            )
        return gradients

    def _rows(self, reading: _TextFeatures, kind: str) -> np.ndarray:
        known = self.vocabularies[kind]
        return (
            pc.index_in(pa.array(reading.features[kind][0]), pa.array(known))
            .fill_null(len(known))
            .to_numpy()
        )

    def _embedded(self, reading: _TextFeatures) -> np.ndarray:
        """The input for every distinct word, and zeros for padding after them."""
        parts = [
            np.add.reduceat(
                self.weights[kind].take(self._rows(reading, kind), axis=0),
                reading.features[kind][1][:-1],
            )
            for kind in _FEATURE_KINDS
        ]
        return np.pad(np.hstack(parts), ((0, 1), (0, 0)))

    def _pass(
        self, embedded: np.ndarray, contents: np.ndarray
    ) -> recurrent.ForwardPass:
        return recurrent.ForwardPass(
            self.weights,
            embedded.take(contents, axis=0).mT,
            contents < len(embedded) - 1,
        )

    def _window_logits(
        self, reading: _TextFeatures, embedded: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        groups = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [self._pass(embedded, reading.contents(group)).logits for group in groups]
        )

    def _worst_windows(self, reading: _TextFeatures, trained: bool) -> pa.Array:
        """The worst window of every text. Before any training, that is the one with the most evidence."""
        embedded = self._embedded(reading)
        windows = np.arange(len(reading.windows.starts))
        if trained:
            scores = self._window_logits(reading, embedded, windows)
        else:
            scores = embedded.sum(axis=1)[reading.contents(windows)].sum(axis=0)
        firsts = reading.windows.offsets[:-1]
        worst = firsts + [own.argmax() for own in np.split(scores, firsts[1:])]
        return pa.array([reading.spelled(window) for window in worst], pa.string())


def _scatter_add(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(rows, column, count) for column in values.T]
    ).astype(values.dtype)


def _compute_feature_log_ratios(
    readings: list[_TextFeatures], kind: str, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The features that several texts have, and by how much more often toxic texts have them, at the least.

    That is the log of the ratio of the two rates, less two standard errors, and never below zero.
    """
    keys = np.empty(0, np.uint64)
    counts = np.empty((0, 2))
    done = 0
    for reading in readings:
        own_keys, own_counts = reading.texts_per_feature(
            kind, labels[done : done + len(reading.offsets) - 1]
        )
        keys = np.concatenate([keys, own_keys])
        counts = np.concatenate([counts, own_counts])
        numbers, examples = factorize(keys)
        keys = keys[examples]
        counts = _scatter_add(counts, numbers, len(examples))
        done += len(reading.offsets) - 1
    common = counts.sum(axis=1) >= _MIN_DOC_FREQUENCY
    clean, toxic = (counts[common] + 0.5).T
    ratio = toxic / (labels.sum() + 1) / (clean / (len(labels) - labels.sum() + 1))
    return keys[common], (np.log(ratio) - 2 * np.sqrt(1 / clean + 1 / toxic)).clip(0)
