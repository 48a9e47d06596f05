"""Stream-stream interval join of order lines and CRM interactions."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, rand, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from ebbflow.plans.enrichment import CRM_KEY
from ebbflow.plans.sales import filter_eligible_lines
from ebbflow.sources.schemas import Schema
from ebbflow.sources.tables import Table
from ebbflow.streaming.hot_lines import HotLineKeys
from ebbflow.streaming.job import StreamJob, for_each_batch

log = logging.getLogger(__name__)

JOIN_SIDES = ("line", "crm")

CRM_MATCHES_SCHEMA: Schema = {
    "customer_cpf": "string",
    "order_line_id": "string",
    "order_date": "date",
    "revenue_amount": "decimal(18,2)",
    "line_loaded_at": "timestamp_ntz",
    "journey": "string",
    "channel": "string",
    "interaction_group": "string",
    "crm_loaded_at": "timestamp_ntz",
}


class CrmMatchJob(StreamJob):
    """Join each eligible order line to its CRM interactions loaded up to ``within_days`` before or after it.

    Files are expected in ``loaded_at`` order, with a tolerance of ``watermark_days``. Watermarks let
    the join evict state that can no longer match. Rows that arrive later may miss matches, so they
    are logged and written to ``quarantine`` with only their own side's columns populated.

    The join key is at order-line grain, which avoids skew from large accounts. Heavily duplicated
    lines are salted if :meth:`prepare` detected them in the source's history.
    """

    name = "crm_matches"
    sources = ("order_lines", "crm_interactions")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        within_days: int = 30,
        watermark_days: int = 2,
    ):
        super().__init__(spark, output_dir)
        self._within_days = within_days
        self._disorder_days = watermark_days
        self.hot_lines = HotLineKeys(spark, self.progress_dir)
        self.table = Table(
            spark, self.path, CRM_MATCHES_SCHEMA | {"batch": "bigint"}, "batch"
        )
        self.quarantine = Table(
            spark, f"{self.path}_quarantine", self.table.schema, "batch"
        )
        # High-water mark of loaded_at for each side as of each batch, in microseconds.
        self._seen = Table(
            spark,
            f"{self.progress_dir}/seen",
            dict.fromkeys([*JOIN_SIDES, "batch"], "bigint"),
            "batch",
        )

    def prepare(self, order_lines: DataFrame, crm_interactions: DataFrame) -> None:
        self.hot_lines.find(
            line=filter_eligible_lines(order_lines), crm=crm_interactions
        )

    def writer(
        self, order_lines: DataFrame, crm_interactions: DataFrame
    ) -> DataStreamWriter:
        streams = {
            "line": self._timed(filter_eligible_lines(order_lines), "line"),
            "crm": self._timed(crm_interactions, "crm"),
        }
        input_dfs = [
            df.select(*(name for name in CRM_MATCHES_SCHEMA if name in df.columns))
            for df in streams.values()
        ]
        for side, other_side in (JOIN_SIDES, JOIN_SIDES[::-1]):
            salts = self.hot_lines.salts(side)
            streams[side] = streams[side].withColumn(
                f"{side}_salt", salts.one(F.hash(rand()))
            )
            streams[other_side] = streams[other_side].withColumn(
                f"{side}_salt", salts.every()
            )

        # The event-time bounds drive state eviction. They are one day wider to allow for daylight saving shifts.
        state_interval = f"INTERVAL {self._within_days + 1} DAYS"
        match_interval = f"INTERVAL {self._within_days} DAYS"
        events = (
            streams["line"]
            .join(streams["crm"], [*CRM_KEY, "line_salt", "crm_salt"])
            .where(
                f"crm_time >= line_time - {state_interval} AND crm_time <= line_time + {state_interval}"
            )
            .where(f"abs(crm_loaded_at - line_loaded_at) <= {match_interval}")
            .select(*CRM_MATCHES_SCHEMA)
        )
        for df in input_dfs:
            events = events.unionByName(df, allowMissingColumns=True)
        return for_each_batch(events, self._store).outputMode("append")

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")

    def _store(self, events: DataFrame, batch_id: int) -> None:
        """Write the batch's matches and quarantine input rows at or behind the watermark from earlier batches."""
        is_match = expr("line_loaded_at IS NOT NULL AND crm_loaded_at IS NOT NULL")
        self.table.replace_partition(events.where(is_match), batch_id)

        input_df = events.where(~is_match).withColumns(
            {side: _to_microseconds(f"{side}_loaded_at") for side in JOIN_SIDES}
        )
        prev_max_df = self._seen.read_partitions([batch_id - 1]).select(*JOIN_SIDES)
        if (prev_max_times := prev_max_df.dropna().first()) is not None:
            watermark = min(prev_max_times) - timedelta(
                self._disorder_days
            ) // timedelta(microseconds=1)
            late_df = input_df.where(coalesce(*JOIN_SIDES) <= watermark)
            if late_count := late_df.count():
                log.warning(
                    "%d rows came out of order and may lack pairs; see %s",
                    late_count,
                    self.quarantine.path,
                )
                self.quarantine.replace_partition(late_df, batch_id)
        new_max_df = (
            input_df.select(*JOIN_SIDES)
            .union(prev_max_df)
            .agg(*(F.max(side).alias(side) for side in JOIN_SIDES))
        )
        self._seen.replace_partition(new_max_df, batch_id)

    def _timed(self, df: DataFrame, side: str) -> DataFrame:
        """Drop rows with null join keys and add a watermarked event-time column derived from ``loaded_at``."""
        event_time = timestamp_micros(_to_microseconds("loaded_at"))
        return (
            df.dropna(subset=list(CRM_KEY))
            .withColumns(
                {f"{side}_time": event_time, f"{side}_loaded_at": col("loaded_at")}
            )
            .withWatermark(f"{side}_time", f"{self._disorder_days} days")
        )


def _to_microseconds(timestamp_col: str) -> Column:
    """Convert a naive timestamp to microseconds since year 0, as Spark treats times up to the Unix epoch as late."""
    return expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0000-01-01', {timestamp_col})"
    )
