"""Entry points that run each table job end to end over a directory of source tables.

Full builds write to ``output_dir`` or a new shared temp directory. Incremental jobs are simulated: an
earlier snapshot of the table is written to a new shared temp directory, and the job brings it up to date.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from ebbflow.jobs import order_headers, state_history
from ebbflow.period import REPORTING_PERIOD, Period, last_day_of_month, to_month_index
from ebbflow.plans.sales import read_sales
from ebbflow.sources.folders import new_temp_path
from ebbflow.sources.tables import Table
from ebbflow.sources.warehouse import loaded_since, read_source, read_sources

# Default run date and load cutoff for simulated incremental runs.
RUN_DATE = date(2025, 12, 15)
SECOND_LOAD_FROM = datetime(2025, 7, 1)


def order_headers_upsert(
    spark: SparkSession, source_dir: str, loaded_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Simulate upserting the header records in two loads, and return the latest record for each order."""
    records = read_source(spark, source_dir, "order_headers")
    table = order_headers.current_orders_table(spark, new_temp_path(spark, "tables"))
    order_headers.upsert_orders(records.where(~loaded_since(loaded_from)), table)
    order_headers.upsert_orders(records.where(loaded_since(loaded_from)), table)
    return table.read().drop("bucket")


def lifecycle_state_history(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Simulate merging the period's last month into the history of customer state intervals, and return the result."""
    sales = read_sales(spark, source_dir)
    table = state_history.history_table(spark, new_temp_path(spark, "tables"))
    if period.length > 1:
        state_history.rebuild(
            sales,
            period.between(period.start, last_day_of_month(period.last - 1)),
            table,
        )
        state_history.merge_month(sales, period, table)
    else:
        state_history.rebuild(sales, period, table)
    return table.read()
