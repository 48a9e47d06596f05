"""Shared helpers for embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, when


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its components are finite. The result is never null."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per non-null ``vec_id`` with its maximum finite ``embedding``, or null if it has none."""
    finite_embedding = when(is_finite("embedding"), col("embedding"))
    keyed_vectors = vectors.select(
        col("vec_id").cast("long"), finite_embedding.alias("embedding")
    ).where("vec_id IS NOT NULL")
    return keyed_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
