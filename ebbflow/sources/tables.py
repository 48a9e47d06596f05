"""Partitioned Parquet tables with idempotent writes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from ebbflow.operators.codebook import EMPTY_CODEBOOK, Codebook
from ebbflow.operators.ranking import get_latest_per_key
from ebbflow.session import run_concurrently, setting
from ebbflow.sources import folders
from ebbflow.sources.schemas import Schema, to_cast_exprs, to_ddl

# Number of batches after which a keyed table's deltas are compacted into its base table.
MAX_DELTAS = 32

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def store(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite an unpartitioned table with ``rows`` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_all(tables: dict[str, DataFrame], base_dir: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``<base_dir>/<name>`` using :func:`store`."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, store, tables.values(), [f"{base_dir}/{name}" for name in tables]
            ),
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.sql(
        f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in schema.items())} LIMIT 0"
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, partitioned by one date, numeric or path-safe string column.

    Assumes a single writer. Only output from successful tasks is committed, so writes tolerate
    executor loss. Partitions are swapped in one at a time after a write succeeds.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition: str

    @property
    def folder(self) -> str:
        """The directory that contains the partitions."""
        return self.path

    def read(self) -> DataFrame:
        """Read the table with columns in schema order. The result is empty before the first write."""
        return self._read(self.folder)

    def read_partitions(self, values: Sequence) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._read(self._folder("{" + ",".join(map(str, values)) + "}"))

    def in_partitions(self, values: Sequence) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        literals = ", ".join(
            f"CAST('{value}' AS {self.schema[self.partition]})" for value in values
        )
        return expr(f"{self.partition} IN ({literals or 'NULL'})")

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values in ``rows``, bounded by the table's partition count."""
        return sorted(
            row[0] for row in rows.select(self.partition).distinct().collect()
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Large partitions are split."""
        return rows.hint("rebalance", self.partition)

    def exists(self) -> bool:
        """Return whether the table has ever been written, even if it is empty."""
        return folders.exists(self.spark, self.path)

    def replace_partition(self, rows: DataFrame, value) -> None:
        """Overwrite one partition with ``rows``, which may omit the partition column."""
        data_schema = {
            name: dtype for name, dtype in self.schema.items() if name != self.partition
        }
        rows.selectExpr(*to_cast_exprs(data_schema)).write.mode("overwrite").parquet(
            self._folder(value)
        )

    def replace_partitions(self, rows: DataFrame, values: Iterable) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any in ``values`` that receive no rows."""
        old_files = {
            value: folders.find_first_path(self.spark, f"{self._folder(value)}/part-*")
            for value in values
        }
        self._write(rows, self.folder, "dynamic")
        for value, old_file in old_files.items():
            # File names are unique per write, so an old file only remains if its partition received no rows.
            if old_file and folders.exists(self.spark, old_file):
                self.replace_partition(create_empty_df(self.spark, self.schema), value)

    def rewrite_partitions(
        self,
        rows: DataFrame,
        values: Iterable = (),
        codebook: Codebook = EMPTY_CODEBOOK,
    ) -> None:
        """Overwrite partitions with data derived from those same partitions.

        The data cannot be recomputed once the overwrite starts, so it is first staged and marked as
        pending. If the process crashes mid-overwrite, :meth:`recover` finishes from the staged copy.
        Columns in ``codebook`` are encoded during the shuffle and sort.
        """
        staging_dir = folders.OwnFolder(self.spark, self.folder, "_staged")
        encoded_df = self.clustered(
            codebook.pack(rows.selectExpr(*to_cast_exprs(self.schema)))
        )
        staged_df = store(
            codebook.unpack(encoded_df.sortWithinPartitions(self.partition)),
            f"{staging_dir.path}/rows",
            "zstd",
        )
        pending_marker = folders.OwnFolder(self.spark, staging_dir.path, "pending")
        self.replace_partitions(
            codebook.unpack(
                codebook.pack(staged_df).sortWithinPartitions(self.partition)
            ),
            values,
        )
        pending_marker.remove()
        staging_dir.remove()

    def recover(self) -> None:
        """Complete an interrupted :meth:`rewrite_partitions`. Call this before reading data to rewrite."""
        for marker, staged_df in zip(self._interrupted(), self.staged()):
            self.replace_partitions(staged_df, ())
            folders.touch(self.spark, f"{marker}/recovered")

    def staged(self) -> list[DataFrame]:
        """Read the staged data left by each interrupted :meth:`rewrite_partitions`."""
        staged_paths = [
            f"{marker.rpartition('/')[0]}/rows" for marker in self._interrupted()
        ]
        return [
            self.spark.read.schema(to_ddl(self.schema)).parquet(path)
            for path in staged_paths
        ]

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Upsert ``rows``, keeping the row with the highest ``order_by`` values for each key.

        The keys must determine the partition. Only partitions present in ``rows`` are read and
        rewritten. The operation is idempotent and independent of load order.
        """
        self.recover()
        rows = rows.selectExpr(*to_cast_exprs(self.schema))
        if partitions := self.partitions_of(rows):
            self.rewrite_partitions(
                get_latest_per_key(
                    self.read_partitions(partitions).union(rows), keys, order_by
                )
            )

    def _interrupted(self) -> list[str]:
        pending_markers = folders.glob_paths(
            self.spark, f"{self.folder}/_staged-*/pending-*"
        )
        return [
            marker
            for marker in pending_markers
            if not folders.exists(self.spark, f"{marker}/recovered")
        ]

    def _read(self, pattern: str) -> DataFrame:
        if not folders.exists(self.spark, pattern):
            return create_empty_df(self.spark, self.schema)
        # List directories in a single wave of tasks. Spark's default of one task per directory is much slower.
        with setting(
            self.spark,
            _LISTING_PARALLELISM_CONF,
            self.spark.sparkContext.defaultParallelism,
        ):
            reader = self.spark.read.schema(to_ddl(self.schema)).option(
                "basePath", self.folder
            )
            return reader.parquet(pattern).selectExpr(*self.schema)

    def _folder(self, value) -> str:
        return f"{self.folder}/{self.partition}={value}"

    def _write(self, rows: DataFrame, target_dir: str, overwrite_mode: str) -> None:
        writer = (
            rows.selectExpr(*to_cast_exprs(self.schema))
            .write.mode("overwrite")
            .partitionBy(self.partition)
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            target_dir, compression="zstd"
        )


class TableNotReady(RuntimeError):
    """Raised when a required table is missing or incomplete."""


class VersionedTable(Table):
    """A table that is replaced atomically and cannot be read until its first build completes.

    Builds alternate between two directories. A successful build is published by creating an empty
    marker file named after its version. A failed build is invisible to readers and is overwritten
    by the next one. The previous version remains readable until that next build starts.
    """

    @property
    def folder(self) -> str:
        """The directory of the published version."""
        if not (version := self._published()):
            raise TableNotReady(f"no build of {self.path} has finished")
        return self._version_folder(version)

    def read(self) -> DataFrame:
        """Read the published version with columns in schema order."""
        if self._interrupted():
            raise TableNotReady(
                f"a change to {self.path} was interrupted; run that job again"
            )
        return super().read()

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the whole table."""
        version = self._published() + 1
        self._write(rows, self._version_folder(version), "static")
        folders.touch(self.spark, f"{self.path}/_published/{version}")

    def _published(self) -> int:
        markers = folders.glob_paths(self.spark, f"{self.path}/_published/[0-9]*")
        return max((int(marker.rpartition("/")[2]) for marker in markers), default=0)

    def _version_folder(self, version: int) -> str:
        return f"{self.path}/{('even', 'odd')[version % 2]}"


class KeyedTable:
    """A merge-on-read table for streams that update a few keys at a time.

    Each batch is written as a delta, and reads select the row with the highest ``order_by`` values per
    key. Deltas rotate through a fixed number of slots and are compacted into the base table before
    the first slot is reused. Because the highest-ranked row is always kept, every step is idempotent.
    """

    def __init__(
        self,
        base_table: Table,
        keys: Sequence[str],
        order_by: Sequence[str],
        deltas: int = MAX_DELTAS,
    ):
        self._main = base_table
        self._keys = keys
        self._order = order_by
        self._slots = deltas
        self._deltas = Table(
            base_table.spark,
            f"{base_table.path}_deltas",
            base_table.schema | {"slot": "int"},
            "slot",
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Batch IDs must be consecutive."""
        slot = batch_id % self._slots
        if slot == 0 and self._deltas.exists():
            self._main.upsert(self._deltas.read(), self._keys, self._order)
        self._deltas.replace_partition(self.latest(rows), slot)

    def versions(self, partitions: Sequence | None = None) -> DataFrame:
        """Read all row versions, optionally limited to ``partitions``. Recently updated keys may have several."""
        deltas = reduce(
            DataFrame.unionByName, self._main.staged(), self._deltas.read().drop("slot")
        )
        if partitions is None:
            return self._main.read().union(deltas)
        return self._main.read_partitions(partitions).union(
            deltas.where(self._main.in_partitions(partitions))
        )

    def latest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate ``versions_df`` to the highest-ranked row per key."""
        return get_latest_per_key(
            versions_df.selectExpr(*to_cast_exprs(self._main.schema)),
            self._keys,
            self._order,
        )

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self.latest(self.versions())
