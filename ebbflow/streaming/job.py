"""Shared streaming job logic: watching a landing directory, checkpointing, and reading the output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from ebbflow.session import setting
from ebbflow.sources import folders
from ebbflow.sources.schemas import SOURCE_TABLES, to_ddl

# The historical row count estimates the maximum state size, which determines the number of state partitions.
ROWS_PER_STATE_PARTITION = 20_000_000

# Interval between checks for whether the running job is outdated.
POLL_SECONDS = 5

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """Base class for jobs that read new files from ``<landing_dir>/<source>`` and update a table in ``output_dir``.

    The checkpoint is stored alongside the table. On restart, the job resumes from it and reprocesses
    at most the in-flight batch. All sinks are idempotent, so this creates no duplicates.
    """

    name: str
    sources: tuple[str, ...]

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.path = f"{output_dir}/{self.name}"
        self.progress_dir = f"{output_dir}/progress/{self.name}"
        # The first run fixes the number of state partitions for the lifetime of the checkpoint.
        self.state_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))

    @classmethod
    def for_day(cls, spark: SparkSession, output_dir: str, today: date) -> StreamJob:
        """Create the job for the given date. Most jobs do not depend on the date."""
        return cls(spark, output_dir)

    @classmethod
    def serve(
        cls,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        interval: str | None = None,
        today: Callable[[], date] = date.today,
    ) -> None:
        """Run the job with :meth:`start`, rolling over to a new instance when it becomes outdated.

        Before its first run, each job is initialized from the files already in the landing directory.
        """
        while True:
            job = cls.for_day(spark, output_dir, today())
            if not folders.exists(
                spark, f"{job.progress_dir}/offsets/*"
            ) and SOURCE_TABLES.keys() >= {*job.sources}:
                job.learn_from(
                    *(
                        job.watch(spark.read, source, f"{landing_dir}/{source}")
                        for source in job.sources
                    )
                )
            query = job.start(landing_dir, interval)
            while not job.is_outdated(today()):
                if query.awaitTermination(POLL_SECONDS):
                    return
            query.stop()

    def is_outdated(self, today: date) -> bool:
        """Return whether :meth:`for_day` would create a different job for ``today``."""
        return False

    def learn_from(self, *history_dfs: DataFrame) -> None:
        """Size the state store and :meth:`prepare` the job from each source's history, before the first run."""
        required_partitions = history_dfs[0].count() // ROWS_PER_STATE_PARTITION
        self.state_partitions = max(
            self.spark.sparkContext.defaultParallelism, required_partitions
        )
        self.prepare(*history_dfs)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink from one stream per source."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the output table."""

    def prepare(self, *history_dfs: DataFrame) -> None:
        """Inspect each source's historical data before the first run. A no-op by default."""

    def watch(
        self, reader: DataStreamReader | DataFrameReader, source: str, path: str
    ) -> DataFrame:
        """Read a source's Parquet files with its declared schema."""
        return reader.schema(to_ddl(SOURCE_TABLES[source])).parquet(path)

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``'5 minutes'``, or ``availableNow`` if omitted.

        Each batch reads all new files unless ``files_per_batch`` is set. In that case files are read in
        modification-time order, which jobs with a watermark rely on.
        """
        read_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        streams = [
            self.watch(
                self.spark.readStream.options(**read_options),
                source,
                f"{landing_dir}/{source}",
            )
            for source in self.sources
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", self.progress_dir)
            .trigger(**trigger)
        )
        with setting(self.spark, _SHUFFLE_PARTITIONS_CONF, self.state_partitions):
            return writer.start()

    def catch_up(self, landing_dir: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(landing_dir).awaitTermination()


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows, cached for reuse, and its ID to ``process_batch``."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.outputMode("update").foreachBatch(process_cached_batch)
