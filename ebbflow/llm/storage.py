"""Persist fitted models and step checkpoints on any Spark-supported file system, without overwriting existing data."""

from __future__ import annotations

from collections.abc import Callable
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ebbflow.sources import folders

# One row per model array, serialized in .npy format. The name is only set for dictionary entries.
_MODEL_SCHEMA = pa.schema(
    {
        "model": pa.string(),
        "field": pa.string(),
        "name": pa.string(),
        "array": pa.binary(),
    }
)

_SUCCESS_MARKER = "/_finished"


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a language, quality or toxicity model to a new folder so it can score other corpora without refitting."""
    rows = [
        {
            "model": type(model).__name__,
            "field": field,
            "name": name,
            "array": _serialize_array(values),
        }
        for field, value in vars(model).items()
        for name, values in (
            value.items() if isinstance(value, dict) else [(None, value)]
        )
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows, _MODEL_SCHEMA)).write.parquet(path)


def load_model[Model](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load a model written by :func:`save_model`. Only plain arrays are read, so loading cannot execute code."""
    fields = {}
    for row in spark.read.parquet(path).collect():
        if row.model != model_class.__name__:
            raise ValueError(
                f"{path} holds a {row.model}, not a {model_class.__name__}"
            )
        values = np.load(BytesIO(row.array), allow_pickle=False)
        if row.name is None:
            fields[row.field] = values if values.ndim > 1 else values.tolist()
        else:
            fields.setdefault(row.field, {})[row.name] = values
    return model_class(**fields)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint from ``folder``, first writing the result of ``compute`` if none exists.

    Each attempt writes to its own subfolder and adds a success marker last, so partial output is never read.
    """
    if not (
        marker_path := folders.find_first_path(
            spark, f"{folder}/attempt-*{_SUCCESS_MARKER}"
        )
    ):
        df = compute()
        attempt = folders.OwnFolder(spark, folder, "attempt")
        df.write.mode("append").parquet(attempt.path)
        marker_path = attempt.path + _SUCCESS_MARKER
        folders.touch(spark, marker_path)
    return spark.read.parquet(marker_path.removesuffix(_SUCCESS_MARKER))


def _serialize_array(values: np.ndarray | list | float) -> bytes:
    buffer = BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
