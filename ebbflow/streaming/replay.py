"""Backfill a streaming job by replaying stored source tables before new files arrive.

Rows are copied unchanged into the job's landing directory in several deliveries. The job runs to
completion after each one, so later runs resume from the checkpoint just as the live job will.
"""

from __future__ import annotations

from datetime import datetime, time
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, pmod, to_date

from ebbflow.sources import folders
from ebbflow.sources.warehouse import loaded_since, read_source
from ebbflow.streaming.feed import FeedIngestJob
from ebbflow.streaming.job import StreamJob

NUM_DELIVERIES = 3


def replay(
    job: StreamJob, source_dir: str, landing_dir: str, deliveries: int = NUM_DELIVERIES
) -> None:
    """Replay the job's sources in ``loaded_at`` order, split at shared dates into similarly sized deliveries."""
    _require_new_folders(job, landing_dir)
    sources = {name: read_source(job.spark, source_dir, name) for name in job.sources}
    quantiles = percentile_approx(
        to_date("loaded_at"), [i / deliveries for i in range(deliveries)], 100
    )
    (start_dates,) = sources[job.sources[0]].agg(quantiles).first()
    job.learn_from(*sources.values())

    cutoff_filters = [
        loaded_since(datetime.combine(day, time.min)) for day in (start_dates or [])[1:]
    ]
    for since_start, since_end in pairwise([lit(True), *cutoff_filters, lit(False)]):
        for name, df in sources.items():
            df.where(since_start & ~since_end).write.mode("append").parquet(
                f"{landing_dir}/{name}"
            )
        job.catch_up(landing_dir)


def replay_feed(
    job: FeedIngestJob,
    source_dir: str,
    landing_dir: str,
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay the stored lines of the flat order feed, keeping each file's lines in the same delivery."""
    _require_new_folders(job, landing_dir)
    (source,) = job.sources
    lines = read_source(job.spark, source_dir, source)
    file_bucket = pmod(F.hash("file_name"), deliveries)
    for bucket in range(deliveries):
        lines.where(file_bucket == bucket).write.mode("append").parquet(
            f"{landing_dir}/{source}"
        )
        job.catch_up(landing_dir)


def _require_new_folders(job: StreamJob, landing_dir: str) -> None:
    if folders.exists(job.spark, landing_dir) or folders.exists(
        job.spark, job.progress_dir
    ):
        raise ValueError(
            f"a replay needs new folders, or {job.name} would get rows twice"
        )
