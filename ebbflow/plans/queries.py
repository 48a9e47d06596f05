"""Main pipeline stages as queries over a directory of source tables. None of them publishes a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbflow.functions.attributes import APP
from ebbflow.period import REPORTING_PERIOD, Period
from ebbflow.plans import attribution
from ebbflow.plans.enrichment import enrich
from ebbflow.plans.sales import prepare_lines, read_sales
from ebbflow.session import freeing_shuffles
from ebbflow.sources.folders import ScratchSpace
from ebbflow.sources.warehouse import (
    read_orders_and_sessions,
    read_source,
    read_sources,
)


def order_lines_prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return eligible order lines with reporting attributes, aggregated to the line grain."""
    return prepare_lines(read_source(spark, source_dir, "order_lines"))


def web_last_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the channel and campaign of the last session per signed-in user and day."""
    daily_touches = attribution.last_touches(
        read_source(spark, source_dir, "web_sessions")
    )
    return daily_touches.drop("ga_session_id").withColumn(
        "booking_origin_type", lit(APP)
    )


def orders_attributed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lines of valid orders with origin, channel and campaign. Rebooked lines appear under each order."""
    order_headers, web_sessions = read_orders_and_sessions(spark, source_dir)
    return attribution.attribute_lines(
        attribution.get_distinct_order_lines(order_headers),
        attribution.last_touches(web_sessions),
    )


def latest_order_per_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest valid order per line id, with its origin, channel and campaign."""
    return attribution.build_latest_attributed_orders(
        *read_orders_and_sessions(spark, source_dir)
    )
