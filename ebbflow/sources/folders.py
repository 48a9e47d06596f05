"""Directory utilities for Hadoop-compatible file systems, and scratch space shared by the cluster."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ebbflow.session import run_concurrently


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return all paths matching a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def find_first_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path matching a glob pattern, or ``None`` if nothing matches."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[0].getPath().toString() if statuses else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def get_shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, which all executors share. Only a local session may do without the setting."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _get_local_folder()
    return root.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class OwnFolder:
    """A uniquely named directory created by the library. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)


class ScratchSpace(OwnFolder):
    """Storage for intermediate tables in the shared directory, where they survive executor loss.

    When used as a context manager, it deletes the tables on exit. Otherwise they remain until the
    application ends, because a DataFrame returned to a caller may still need to read them.

    ``compact`` enables zstd compression, trading slightly slower writes for lower disk usage.
    """

    def __init__(self, spark: SparkSession, compact: bool = False):
        super().__init__(spark, get_shared_folder(spark), "scratch")
        self._spark = spark
        self._compression = "zstd" if compact else None
        self._file_system.deleteOnExit(self._location)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back, truncating its lineage."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression=self._compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def keep_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize independent DataFrames concurrently with :meth:`keep`."""
        return run_concurrently(self._spark, self.keep, dfs)

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``df`` with :meth:`keep` and also return its row count, available from the Parquet footers."""
        materialized_df = self.keep(df)
        return materialized_df, materialized_df.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


@cache
def _get_local_folder() -> str:
    """Return the temporary directory used as the shared directory in local mode."""
    return Path(tempfile.mkdtemp(prefix="ebbflow-")).as_uri()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
