"""Streaming ingestion of the flat order feed's CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, replace, url_decode
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from ebbflow.feed import parsing
from ebbflow.functions.measures import MONEY_TYPE, sum_money
from ebbflow.sources import folders
from ebbflow.sources.schemas import FLAT_ORDERS, Schema
from ebbflow.sources.tables import Table
from ebbflow.streaming.job import StreamJob, for_each_batch

log = logging.getLogger(__name__)

# Maps each count column in the load report to the parse outcome it counts.
LINE_COUNTS = {
    "skipped_lines": parsing.SKIPPED,
    "accepted_lines": parsing.ACCEPTED,
    "shape_rejects": parsing.MALFORMED_RECORD,
    "value_rejects": parsing.INVALID_VALUE,
}
LOAD_REPORT_SCHEMA: Schema = {
    **dict.fromkeys(LINE_COUNTS, "bigint"),
    "revenue": MONEY_TYPE,
    "first_order_date": "date",
    "last_order_date": "date",
}
QUARANTINE_SCHEMA: Schema = {
    "line_number": "bigint",
    "line_text": "string",
    "reject_reason": "string",
}


class FeedIngestJob(StreamJob):
    """Ingest each record exactly once, into ``orders`` if valid or ``quarantine`` if not, with a report per file.

    Records arrive as rows tagged with their file name, so they may contain any text, including line
    breaks. Each batch overwrites its own partition in all three tables, so retries are idempotent.
    """

    name = "order_feed_records"
    sources = ("order_csv_lines",)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.orders = self._table("orders", FLAT_ORDERS)
        self.quarantine = self._table("quarantine", QUARANTINE_SCHEMA)
        self._loads = self._table("loads", LOAD_REPORT_SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return for_each_batch(parsing.parse_lines(lines), self._load)

    def result(self) -> DataFrame:
        """Return per-file line counts by outcome, plus the revenue and order date range of accepted lines."""
        return _aggregate_loads_by_file(self._loads.read())

    def _table(self, name: str, schema: Schema) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{name}",
            {"file_name": "string", **schema, "batch": "bigint"},
            "batch",
        )

    def _load(self, parsed_df: DataFrame, batch_id: int) -> None:
        line_metrics = parsed_df.selectExpr(
            "file_name",
            *(
                f"int(outcome = '{outcome}') AS {name}"
                for name, outcome in LINE_COUNTS.items()
            ),
            "revenue_amount AS revenue",
            "order_date AS first_order_date",
            "order_date AS last_order_date",
        )
        self.orders.replace_partition(parsing.accepted(parsed_df), batch_id)
        self.quarantine.replace_partition(
            parsing.get_rejected_lines(parsed_df), batch_id
        )
        self._loads.replace_partition(_aggregate_loads_by_file(line_metrics), batch_id)


class FeedFolderIngestJob(FeedIngestJob):
    """Ingest the feed from a directory of raw UTF-8 text files, which must contain one record per line.

    This keeps large files splittable, but a record with a quoted line break is rejected as two lines.
    A leading byte-order mark is stripped, and line numbers are unavailable. Spark skips files whose
    names start with ``_`` or ``.``, treating them as incomplete. Such ``.csv`` files are logged and
    listed in the report with null counts.
    """

    name = "order_feed"
    sources = ("order_csv",)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._watched = None

    def watch(self, reader: DataStreamReader, source: str, path: str) -> DataFrame:
        """Read the text files in ``path`` as one row per line."""
        self._watched = path
        self.unread_files()
        file_name = url_decode(
            replace("_metadata.file_name", lit("+"), lit("%2B"))
        ).alias("file_name")
        return reader.text(path).select(
            file_name, expr("bigint(null) AS line_number"), expr("value AS line_text")
        )

    def unread_files(self) -> list[str]:
        """Log and return the names of CSV files in the watched directory that Spark skips."""
        paths = (
            folders.glob_paths(self.spark, f"{self._watched}/[._]*.csv")
            if self._watched
            else []
        )
        for path in paths:
            log.warning(
                "%s is not loaded until its name no longer begins with _ or .", path
            )
        return [path.rpartition("/")[2] for path in paths]

    def result(self) -> DataFrame:
        skipped_files = explode(lit(self.unread_files()).cast("array<string>")).alias(
            "file_name"
        )
        return (
            super()
            .result()
            .unionByName(
                self.spark.range(1).select(skipped_files), allowMissingColumns=True
            )
        )

    def _load(self, parsed_df: DataFrame, batch_id: int) -> None:
        self.unread_files()
        super()._load(parsed_df, batch_id)


def _aggregate_loads_by_file(load_metrics: DataFrame) -> DataFrame:
    return load_metrics.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in LINE_COUNTS),
        sum_money().alias("revenue"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )
