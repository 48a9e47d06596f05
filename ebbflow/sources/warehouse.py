"""Readers for the warehouse source tables, stored as ``<source_dir>/<table>.parquet``."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from ebbflow.sources.schemas import SOURCE_TABLES, to_ddl


class Sources(NamedTuple):
    """The four inputs of the enriched table."""

    order_lines: DataFrame
    order_headers: DataFrame
    web_sessions: DataFrame
    crm_interactions: DataFrame

    def where(self, condition: Column) -> Sources:
        """Apply the same filter to all four sources, e.g. on ``loaded_at``."""
        return Sources(*(source.where(condition) for source in self))


def loaded_since(cutoff: datetime) -> Column:
    """Return a predicate for rows loaded at or after ``cutoff``. Both timestamps are timezone-naive."""
    return expr(f"loaded_at >= TIMESTAMP_NTZ '{cutoff.isoformat(' ')}'")


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source with its declared schema."""
    return spark.read.schema(to_ddl(SOURCE_TABLES[table])).parquet(
        f"{source_dir}/{table}.parquet"
    )


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Read the four inputs of the enriched table with their declared schemas."""
    return Sources(
        *(read_source(spark, source_dir, table) for table in Sources._fields)
    )


def read_orders_and_sessions(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the two attribution inputs: order headers and web sessions."""
    return read_source(spark, source_dir, "order_headers"), read_source(
        spark, source_dir, "web_sessions"
    )
