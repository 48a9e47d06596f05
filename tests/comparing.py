"""Helpers for comparing Spark results with reference SQL and inspecting plans and output files."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ebbflow.sources.tables import Table


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(sql: str, source_dir: str) -> list[tuple]:
    """Run a SQL statement against the source tables and return its rows."""
    with connect(source_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, source_dir: str) -> int:
    """Assert that column names and row multisets match, with a tolerance for doubles, and return the row count."""
    double_cols = [name for name, dtype in result_df.dtypes if dtype == "double"]
    exact_cols = ", ".join(
        f'"{name}"' for name in result_df.columns if name not in double_cols
    )
    with connect(source_dir) as connection:
        connection.register("actual", result_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        assert result_df.columns == connection.table("expected").columns
        for left, right in (("actual", "expected"), ("expected", "actual")):
            diff = connection.sql(
                f"SELECT {exact_cols} FROM {left} EXCEPT ALL SELECT {exact_cols} FROM {right} LIMIT 5"
            )
            assert (
                diff.fetchall() == []
            ), f"rows that are only {left}: {diff.fetchall()}"
        for name in double_cols:
            actual, expected = (
                connection.sql(
                    f"SELECT {name} FROM {table} ORDER BY {exact_cols}"
                ).fetchall()
                for table in ("actual", "expected")
            )
            np.testing.assert_allclose(
                np.array(actual, float),
                np.array(expected, float),
                1e-9,
                1e-9,
                err_msg=name,
            )
        return connection.sql("SELECT count(*) FROM expected").fetchall()[0][0]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with all executed physical plans, including writes and micro-batches."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_latest_executions() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    last_id = next(
        (execution.executionId() for execution in iter_latest_executions()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_id, iter_latest_executions()
    )
    plans.extend(execution.physicalPlanDescription() for execution in new_executions)


def get_shuffled_columns(plans: list[str]) -> set[str]:
    """Return the input column names of every shuffle or sort in plans captured by :func:`executed_plans`."""
    inputs = re.findall(
        r"\) (?:Exchange|Sort)\b.*\nInput \[\d+\]: (.*)", "\n".join(plans)
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(tuple(row.values()) for row in df.toArrow().to_pylist())


def list_partition_files(table: Table) -> dict[str, set[str]]:
    """Return the data file names in each table partition. Spark generates new file names on every write."""
    partition_dirs = Path(table.folder.removeprefix("file:")).glob(
        f"{table.partition}=*"
    )
    return {
        path.name.partition("=")[2]: {file.name for file in path.glob("*.parquet")}
        for path in partition_dirs
    }


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files in a directory."""
    return set(Path(directory).rglob("*.parquet"))
