"""Helpers for building small test corpora. All text, including placeholder insults, is made of synthetic words."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "ska vik ulf str øy hjem berg sk rn tj".split(),
    "south": "la mi ño ci ón ar do que ll es".split(),
    "east": "жа ли но ст ра ко ви пр ше ум".split(),
}

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row site page line lines dropped size lot copies rows weight score label chunk content digest shard piece length "
    "offset ids host path rule token node block point cutoff rank col component_id"
).split()


def words(random: Random, count: int, language: str = "north") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    return [
        "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        for _ in range(count)
    ]


def prose(random: Random, count: int, language: str = "north") -> str:
    """Generate punctuated text containing ``count`` synthetic words."""
    return " ".join(
        word + random.choice([""] * 8 + [",", "."])
        for word in words(random, count, language)
    )


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL string."""
    return spark.createDataFrame(
        rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: lit(f"own {name}")
            for name in CLASHING_COLUMNS
            if name not in df.columns
        }
    )


def write_corpus(corpus_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def brute_force_components(
    nodes: list[int], edges: set[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
