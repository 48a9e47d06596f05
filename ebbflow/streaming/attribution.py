"""Streaming last-touch and order attribution with support for arbitrarily late sessions.

Lateness cannot be bounded by a watermark, so these jobs keep all state in their stored tables.
Each micro-batch writes rows only for the users and dates it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import DataStreamWriter

from ebbflow.functions.calendar import collect_distinct_dates, in_dates
from ebbflow.operators.joins import filter_by_keys, lookup_join
from ebbflow.plans.attribution import (
    TOUCH_KEY,
    TOUCH_ORDER,
    digital_orders,
    reported_channel,
    get_touches,
)
from ebbflow.sources.folders import ScratchSpace
from ebbflow.sources.schemas import Schema
from ebbflow.sources.tables import KeyedTable, Table
from ebbflow.streaming.job import StreamJob, for_each_batch

TOUCH_SCHEMA: Schema = {
    "ga_session_id": "bigint",
    "channel_group": "string",
    "campaign_non_direct": "string",
}
LAST_TOUCHES_SCHEMA: Schema = {
    "user_id": "string",
    "attribution_date": "date",
    **TOUCH_SCHEMA,
    "month": "date",
}

ORDER_DAY_KEY = ("customer_id", "order_date")
ORDER_KEY = ("order_id", *ORDER_DAY_KEY)
ATTRIBUTED_ORDERS_SCHEMA: Schema = {
    "order_id": "bigint",
    "customer_id": "string",
    "order_date": "date",
    **TOUCH_SCHEMA,
    "month": "date",
}


class LastTouchJob(StreamJob):
    """Maintain each signed-in user's last touch per day. Only a higher-ranked session replaces the stored one."""

    name = "last_touches"
    sources = ("web_sessions",)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = _get_touch_table(spark, self.path)

    def writer(self, web_sessions: DataFrame) -> DataStreamWriter:
        return _with_month(
            get_touches(web_sessions), "attribution_date"
        ).writeStream.foreachBatch(self.table.apply)

    def result(self) -> DataFrame:
        return self.table.read().drop("month")


class OrderAttributionJob(StreamJob):
    """Attribute each digital order to its same-day last touch, updating it when a higher-ranked session arrives."""

    name = "order_attribution"
    sources = ("order_headers", "web_sessions")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = KeyedTable(
            Table(spark, self.path, ATTRIBUTED_ORDERS_SCHEMA, "month"),
            ORDER_KEY,
            TOUCH_ORDER,
        )
        self._touches = _get_touch_table(spark, f"{self.path}_touches")

    def writer(
        self, order_headers: DataFrame, web_sessions: DataFrame
    ) -> DataStreamWriter:
        sessions = get_touches(web_sessions).withColumns(
            dict(zip(ORDER_DAY_KEY, map(col, TOUCH_KEY)))
        )
        events = digital_orders(order_headers).unionByName(
            sessions, allowMissingColumns=True
        )
        return for_each_batch(_with_month(events, "order_date"), self._apply)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *ORDER_KEY, reported_channel().alias("channel_group"), "campaign_non_direct"
        )

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        """Upsert the batch's sessions, then recompute attribution for the affected customers and dates only."""
        self._touches.apply(events.where("attribution_date IS NOT NULL"), batch_id)
        with ScratchSpace(self.spark) as scratch:
            affected_keys = scratch.keep(events.select(*ORDER_DAY_KEY).distinct())
            dates = collect_distinct_dates(affected_keys)
            months = sorted({day.replace(day=1) for day in dates})

            existing_orders = filter_by_keys(
                self.table.versions(months).where(in_dates("order_date", dates)),
                affected_keys,
            )
            new_orders = events.where("attribution_date IS NULL")
            orders = (
                existing_orders.select(*ORDER_KEY, "month")
                .union(new_orders.select(*ORDER_KEY, "month"))
                .distinct()
            )

            sessions = self._touches.versions(months).where(
                in_dates("attribution_date", dates)
            )
            last_touch = self._touches.latest(
                filter_by_keys(sessions, affected_keys.toDF(*TOUCH_KEY))
            ).drop("month")
            attributed_orders = lookup_join(
                orders,
                last_touch.withColumnsRenamed(dict(zip(TOUCH_KEY, ORDER_DAY_KEY))),
                ORDER_DAY_KEY,
            )
            # Materialize the result first, because it reads from the table being written.
            self.table.apply(scratch.keep(attributed_orders), batch_id)


def _get_touch_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        Table(spark, path, LAST_TOUCHES_SCHEMA, "month"), TOUCH_KEY, TOUCH_ORDER
    )


def _with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("month", trunc(date_col, "month"))
