"""Corpus directory layout and settings shared by the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SEQUENCE_TOKENS = 4096
END_ID = 1

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Decision threshold at or above which a classifier predicts label 1.
MIN_LABEL_SCORE = 0.3

# Minimum language score to keep a document: most of its text must be in one known language.
MIN_LANGUAGE_SCORE = 0.5

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Spark and Python each hold several copies of a batch, which can contain 64 MB of text by default.
ARROW_BATCH_BYTES = 4 << 20


def configure_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes for the rest of the session. Results are unaffected."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used to build sequences. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")
