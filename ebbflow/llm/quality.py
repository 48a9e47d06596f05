"""Text quality scoring with a byte-level convolutional network.

Each text is split into overlapping chunks, which are convolved with learned filters and max-pooled.
Across chunks, mean pooling measures how much of the text shows a pattern, and max pooling whether
any part does. A small dense layer maps both to one probability. Byte inputs need no tokenizer and
preserve the markup, symbols and all-caps text that word-level features lose. The filters are too
narrow to detect consecutive repeated words, so repeats are replaced with a marker byte.

The network is trained on a bounded sample. Scoring is a single scan of the corpus with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ebbflow.llm.arrays import (
    SlidingWindows,
    TokenizedTexts,
    to_byte_buffer,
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

CHUNK_BYTES = 256

# Sentinel values that never occur in valid UTF-8.
_REPEAT_MARKER = 255
_PADDING = 256

_CHUNKS_PER_BATCH = 32
_TEXTS_PER_STEP = 24


@dataclass(frozen=True)
class QualityModel:
    """Network weights, whose size is independent of the data. Filters are indexed as ``[offset, byte, filter]``."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        sample: TrainingSample,
        num_filters: int = 32,
        kernel_size: int = 4,
        hidden_size: int = 16,
        steps: int = 400,
        seed: int = 0,
    ) -> QualityModel:
        """Train on full texts, where label 1 means high quality. With an empty sample, every text scores 0.5."""
        rng = np.random.default_rng(seed)
        weights = {
            "filters": random_weights(rng, 0.1, kernel_size, _PADDING + 1, num_filters),
            "dense": random_weights(
                rng, num_filters**-0.5, 2 * num_filters, hidden_size
            ),
            "dense_bias": np.zeros(hidden_size, np.float32),
            "output": np.zeros(hidden_size, np.float32),
            "bias": np.zeros(1, np.float32),
        }
        optimiser = Adam(weights, dict.fromkeys(weights, 0.01), steps)
        for indices in iter_minibatches(
            rng, len(sample.labels), _TEXTS_PER_STEP, steps
        ):
            forward = ForwardPass(weights, sample.texts.take(indices), learning=True)
            optimiser.step(
                forward.gradients(
                    (sigmoid(forward.logits) - sample.labels[indices]) / len(indices)
                )
            )
        weights["bias"] += sample.odds_shift
        return cls(weights)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`score` for one Arrow batch of texts."""
        return pa.array(
            sigmoid(ForwardPass(self.weights, texts).logits.astype(np.float64))
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, based only on its bytes.

        The score is never null: null texts are treated as empty. Identical texts get the same score,
        and texts are never truncated.
        """
        return map_text_batches(self.probabilities, "double", text)


class ForwardPass:
    """A forward pass over a batch of texts. ``logits`` holds one value per text."""

    def __init__(self, weights: Weights, texts: pa.Array, learning: bool = False):
        filters = weights["filters"]
        data, offsets = mask_repeated_words(texts)
        chunks = SlidingWindows.over(offsets, CHUNK_BYTES, overlap=2 * len(filters))
        chunk_maxima, self._causes = [], []
        for start in range(0, len(chunks.starts), _CHUNKS_PER_BATCH):
            chunk_bytes = chunks.contents(
                data, slice(start, start + _CHUNKS_PER_BATCH), _PADDING
            )
            activations = _convolve(filters, chunk_bytes)
            chunk_maxima.append(activations.max(axis=0))
            if learning:
                argmax_windows = (
                    activations.argmax(axis=0) + np.arange(len(filters))[:, None, None]
                )
                self._causes.append(
                    chunk_bytes[
                        argmax_windows, np.arange(chunk_bytes.shape[1])[:, None]
                    ]
                )

        self._weights = weights
        self._peaks = np.concatenate(chunk_maxima)
        self._firsts = chunks.offsets[:-1]
        self._counts = np.diff(chunks.offsets)
        means = (
            np.add.reduceat(self._peaks, self._firsts, dtype=np.float64)
            / self._counts[:, None]
        )
        self._pooled = np.hstack(
            [means, np.maximum.reduceat(self._peaks, self._firsts)]
        )
        self._hidden = np.tanh(self._pooled @ weights["dense"] + weights["dense_bias"])
        self.logits = self._hidden @ weights["output"] + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> Weights:
        """Backpropagate ``grad_logits`` to the weights. Filter gradients flow only through max-pooled positions."""
        weights = self._weights
        grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - self._hidden**2)
        grad_mean, grad_max = np.hsplit(
            self._per_chunk(grad_hidden @ weights["dense"].T), 2
        )
        is_max = self._peaks == self._per_chunk(np.hsplit(self._pooled, 2)[1])
        tie_counts = self._per_chunk(np.add.reduceat(is_max, self._firsts))
        grad_chunk_maxima = (
            grad_mean / self._per_chunk(self._counts)[:, None]
            + grad_max * is_max / tie_counts
        )

        grad_filters = np.zeros_like(weights["filters"])
        for grad_slice, input_bytes in zip(
            grad_filters, np.concatenate(self._causes, axis=1)
        ):
            np.add.at(
                grad_slice,
                (input_bytes, np.arange(input_bytes.shape[1])),
                grad_chunk_maxima.astype(grad_slice.dtype),
            )
        return {
            "filters": grad_filters,
            "dense": self._pooled.T @ grad_hidden,
            "dense_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ self._hidden,
            "bias": grad_logits.sum(keepdims=True),
        }

    def _per_chunk(self, per_text: np.ndarray) -> np.ndarray:
        return np.repeat(per_text, self._counts, axis=0)


def mask_repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-padded text bytes and per-text offsets, masking each word that repeats the previous one."""
    data, offsets = to_byte_buffer(texts, b" ", b" ")
    data = data.copy()
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    is_repeat = (hashes == np.roll(hashes, 1)) & (
        positions_within_runs(np.diff(words.offsets)) > 0
    )
    starts = words.starts[is_repeat]
    lengths = words.lengths[is_repeat]
    data[np.repeat(starts, lengths) + positions_within_runs(lengths)] = _REPEAT_MARKER
    return data, offsets


def _convolve(filters: np.ndarray, chunk_bytes: np.ndarray) -> np.ndarray:
    """Return ``[position, chunk, filter]`` activations. On one-hot bytes, convolution is a sum of table lookups."""
    num_positions = len(chunk_bytes) - len(filters) + 1
    activations = filters[0].take(chunk_bytes[:num_positions], axis=0)
    for offset in range(1, len(filters)):
        activations += filters[offset].take(
            chunk_bytes[offset : offset + num_positions], axis=0
        )
    return activations
