"""Training utilities shared by the two text classifiers: bounded sampling of labelled texts and the optimiser."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from ebbflow.sources.folders import ScratchSpace

TEXTS_PER_LABEL = 2000
BYTES_PER_LABEL = 16 << 20

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated texts with binary labels. Adding ``odds_shift`` converts sample log odds to full-dataset log odds."""

    texts: pa.Array
    labels: np.ndarray
    odds_shift: float = 0.0


def sample_by_label(
    examples: DataFrame,
    texts_per_label: int = TEXTS_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
    seed: int = 0,
) -> TrainingSample:
    """Draw a reproducible stratified sample of ``examples`` (``doc_id``, ``text``, ``label``) for training.

    Each label contributes at most ``texts_per_label`` texts and ``bytes_per_label`` bytes, so the
    minority class is well represented and memory is bounded. Texts are never truncated. Rows with a
    null id or a label other than 0 or 1 are dropped, duplicate rows count once, and null texts are
    treated as empty.
    """
    valid_df = examples.select(
        "doc_id", col("label").cast("int"), coalesce("text", lit("")).alias("text")
    )
    valid_df = valid_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
    sort_keys = [xxhash64(lit(seed), "doc_id"), col("doc_id")]
    with ScratchSpace(examples.sparkSession) as scratch:
        ids = scratch.keep(valid_df.select("doc_id", "label").distinct())
        label_counts = dict(ids.groupBy("label").count().collect())
        negative, positive = (
            ids.where(f"label = {label}").orderBy(*sort_keys).limit(texts_per_label)
            for label in (0, 1)
        )
        sampled_ids = negative.union(positive).toArrow()["doc_id"].to_pylist()

    # An IN predicate is pushed down to the text scan, regardless of any joins above it.
    texts = valid_df.where(
        f"doc_id IN ({', '.join(map(str, sampled_ids)) or 'NULL'})"
    ).distinct()
    texts = texts.withColumn("text", make_valid_utf8("text")).where(
        octet_length("text") <= bytes_per_label
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy(*sort_keys, "text")
    )
    rows = (
        texts.withColumn("bytes", cumulative_bytes)
        .where(col("bytes") <= bytes_per_label)
        .toArrow()
    )
    rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "label", "bytes")])

    labels = rows["label"].to_numpy()
    fractions = [
        (np.count_nonzero(labels == label) + 1) / (label_counts.get(label, 0) + 1)
        for label in (0, 1)
    ]
    return TrainingSample(
        rows["text"].combine_chunks(),
        labels.astype(np.float32),
        log(fractions[0] / fractions[1]),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Return normally distributed initial weights."""
    return rng.normal(0, scale, shape).astype(np.float32)


def iter_minibatches(
    rng: np.random.Generator, num_examples: int, batch_size: int, steps: int
) -> Iterator[np.ndarray]:
    """Yield example indices for each training step, reshuffling every epoch. Yield nothing if there are no examples."""
    remaining = np.empty(0, np.int64)
    for _ in range(steps if num_examples else 0):
        if len(remaining) < min(batch_size, num_examples):
            remaining = rng.permutation(num_examples)
        yield remaining[:batch_size]
        remaining = remaining[batch_size:]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with learning rates that decay linearly to zero over ``steps``."""

    def __init__(self, weights: Weights, learning_rates: dict[str, float], steps: int):
        self._weights = weights
        self._rates = learning_rates
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Apply one gradient update to the weights in place."""
        decay = 1 - self._taken / self._steps
        self._taken += 1
        scale = decay * (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                self._rates[name]
                * scale
                * first_moment
                / (np.sqrt(second_moment) + 1e-7)
            )
