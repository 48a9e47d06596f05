"""Read and write directories of UTF-8 CSV files with headers, using a dialect that round-trips losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.sources.schemas import Schema, to_ddl

# Quotes are doubled as in RFC 4180. By default, Spark escapes them with a backslash and trims whitespace on write.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Overwrite ``path`` with ``df`` as CSV. Nulls and empty strings both become empty fields.

    Values may contain newlines, which makes the files non-splittable, so they are kept small.
    """
    df.write.mode("overwrite").options(
        **_DIALECT, emptyValue="", maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files in this dialect, failing on a header mismatch or malformed record."""
    reader = spark.read.schema(to_ddl(schema)).options(**_DIALECT)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
