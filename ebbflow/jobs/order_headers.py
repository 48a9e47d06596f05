"""A stored table with the latest record for each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ebbflow.sources.schemas import ORDER_HEADERS
from ebbflow.sources.tables import Table

# Keep the most recently loaded record; the other columns are tie-breakers for equal load times.
RECORD_SORT_COLUMNS = (
    "loaded_at",
    "fulfilled_product_ids",
    "order_status",
    "booking_channel",
    "ordered_product_ids",
    "created_at",
    "customer_id",
)

# Ranges of consecutive order ids share a bucket, so a load of recent orders rewrites few buckets.
# The partitioning of existing tables depends on both values.
ORDER_RANGE_SIZE = 1_000_000
NUM_BUCKETS = 1024


def current_orders_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of current order records, partitioned by order id ``bucket``."""
    return Table(
        spark,
        f"{output_dir}/current_orders",
        ORDER_HEADERS | {"bucket": "int"},
        "bucket",
    )


def upsert_orders(records: DataFrame, table: Table) -> None:
    """Upsert records by order id. Loads may arrive out of order or be replayed."""
    bucket = expr(f"pmod(order_id div {ORDER_RANGE_SIZE}, {NUM_BUCKETS})")
    table.upsert(
        records.withColumn("bucket", bucket), ["order_id"], RECORD_SORT_COLUMNS
    )
