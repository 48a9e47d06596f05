"""CSV jobs over a directory of source tables. Without an ``output_dir`` they write to a new shared temp directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.feed import loading
from ebbflow.feed.parsing import accepted, parse_lines
from ebbflow.lifecycle.distributions import compute_revenue_by_state
from ebbflow.period import REPORTING_PERIOD, Period
from ebbflow.plans.sales import to_sales, filter_eligible_lines
from ebbflow.sources.csv_files import read_csv, write_csv
from ebbflow.sources.folders import new_temp_path
from ebbflow.sources.schemas import FLAT_ORDERS
from ebbflow.sources.warehouse import read_source


def order_csv_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the flat order feed, returning valid lines as typed rows and quarantined ones with their reject reason."""
    lines = read_source(spark, source_dir, "order_csv_lines")
    flat_orders, quarantined = loading.ingest(
        lines, output_dir or new_temp_path(spark, "feed")
    )
    return flat_orders.unionByName(quarantined, allowMissingColumns=True).select(
        "record_id", "reject_reason", *FLAT_ORDERS
    )


def order_csv_lifecycle(
    spark: SparkSession, source_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute customer counts and window revenue per month and state directly from the flat order feed."""
    sales = to_sales(loading.to_order_lines(_read_flat_orders(spark, source_dir)))
    return compute_revenue_by_state(sales, period).drop("month_revenue")


def order_csv_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert the flat order feed to the enriched table's schema, so it can be classified like warehouse rows."""
    return loading.to_customer_orders(_read_flat_orders(spark, source_dir))


def order_lines_csv_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the eligible order lines as CSV files, and return the rows read back from them."""
    path = f"{output_dir or new_temp_path(spark, 'export')}/order_lines_csv"
    lines = filter_eligible_lines(read_source(spark, source_dir, "order_lines")).drop(
        "loaded_at"
    )
    write_csv(lines, path)
    return read_csv(spark, path, dict(lines.dtypes))


def _read_flat_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return accepted(parse_lines(read_source(spark, source_dir, "order_csv_lines")))
