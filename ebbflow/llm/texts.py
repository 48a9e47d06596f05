"""Spark helpers for measuring corpus size and applying a model to a text column."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, make_valid_utf8, octet_length

from ebbflow.llm.arrays import iter_slices

_SLICE_BYTES = 1 << 20


def measure_corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    row_count, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return row_count, total_bytes or 0


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Repair invalid UTF-8, then apply ``func`` in batches of about 1 MiB. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_slices(texts, _SLICE_BYTES)]
        )

    return arrow_udf(apply, return_type)(make_valid_utf8(text))
