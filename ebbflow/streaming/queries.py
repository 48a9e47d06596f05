"""Queries that replay source tables through a streaming job and return its output.

If ``output_dir`` is given, the job can later resume from ``<output_dir>/landing/<job name>``.
Otherwise, the replay writes to a new shared temporary directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbflow.period import REPORTING_PERIOD, Period
from ebbflow.sources.folders import new_temp_path
from ebbflow.streaming.attribution import LastTouchJob, OrderAttributionJob
from ebbflow.streaming.crm import CrmMatchJob
from ebbflow.streaming.feed import FeedIngestJob
from ebbflow.streaming.job import StreamJob
from ebbflow.streaming.replay import replay, replay_feed
from ebbflow.streaming.sales import CustomerStateJob, DailySalesJob


def stream_last_touch(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream web sessions and return each user's last touch per day."""
    return _run_replay(LastTouchJob, spark, source_dir, output_dir)


def stream_daily_sales(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily sales by brand and product type, updating past days as late order lines arrive."""
    return _run_replay(DailySalesJob, spark, source_dir, output_dir)


def stream_order_attribution(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute streaming digital orders, updating them when same-day sessions arrive late."""
    return _run_replay(OrderAttributionJob, spark, source_dir, output_dir)


def stream_crm_matching(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streaming order lines to the CRM interactions loaded within 30 days of them."""
    return _run_replay(CrmMatchJob, spark, source_dir, output_dir)


def stream_customer_state(
    spark: SparkSession,
    source_dir: str,
    period: Period = REPORTING_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream order lines and return each customer's lifecycle state for the period's last month."""
    return _run_replay(
        CustomerStateJob, spark, source_dir, output_dir, run_date=period.end
    )


def stream_csv_folder_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each order CSV file exactly once as it arrives and return a load report per file."""
    return _run_replay(FeedIngestJob, spark, source_dir, output_dir, replay_feed)


def _run_replay(
    kind: type[StreamJob],
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    deliver: Callable = replay,
    **options,
) -> DataFrame:
    output_dir = output_dir or new_temp_path(spark, "stream")
    job = kind(spark, output_dir, **options)
    deliver(job, source_dir, f"{output_dir}/landing/{job.name}")
    return job.result()
