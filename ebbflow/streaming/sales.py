"""Streaming aggregation of order lines into daily sales and customer lifecycle states.

Running totals are kept in Spark's state store, and each batch upserts those that changed. Totals
increase monotonically, so the greater version of a row is the newer one and retries are idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, pmod, rand, xxhash64, year
from pyspark.sql.streaming import DataStreamWriter

from ebbflow.functions.calendar import in_slice
from ebbflow.functions.measures import MONEY_TYPE, sum_money, sum_integers
from ebbflow.functions.states import lifecycle_state, slice_conditions
from ebbflow.lifecycle.monthly import TOTAL_COLUMNS
from ebbflow.operators.activity import CUSTOMER
from ebbflow.period import Period
from ebbflow.plans.sales import to_sales
from ebbflow.sources.schemas import Schema
from ebbflow.sources.tables import KeyedTable, Table
from ebbflow.streaming.hot_lines import HotLineKeys
from ebbflow.streaming.job import StreamJob

DAY_KEY = ("order_date", "brand", "product_type")
DAILY_SALES_SCHEMA: Schema = {
    "order_date": "date",
    "brand": "string",
    "product_type": "string",
    "line_rows": "bigint",
    "revenue": MONEY_TYPE,
    "unit_volume": "bigint",
    "year": "int",
}

CUSTOMER_BUCKETS = 16
CUSTOMER_STATES_SCHEMA: Schema = {
    CUSTOMER: "string",
    **dict.fromkeys(TOTAL_COLUMNS, "bigint"),
    "lifecycle_overall": "string",
    "last_order_date": "date",
    "bucket": "int",
}


class DailySalesJob(StreamJob):
    """Aggregate sales by day, brand and product type. Key cardinality is low, so all state is kept for late rows."""

    name = "daily_sales"
    sources = ("order_lines",)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = KeyedTable(
            Table(spark, self.path, DAILY_SALES_SCHEMA, "year"), DAY_KEY, ["line_rows"]
        )

    def writer(self, order_lines: DataFrame) -> DataStreamWriter:
        totals = (
            to_sales(order_lines)
            .groupBy(*DAY_KEY)
            .agg(
                count("*").alias("line_rows"),
                sum_money().alias("revenue"),
                sum_integers("unit_volume").alias("unit_volume"),
            )
            .withColumn("year", year("order_date"))
        )
        return totals.writeStream.outputMode("update").foreachBatch(self.table.apply)

    def result(self) -> DataFrame:
        return self.table.read().drop("year")


class CustomerStateJob(StreamJob):
    """Maintain each customer's line counts and lifecycle state for the month of ``run_date`` (default: today).

    Each order line ID in that month's slice has its own key in the state store, which avoids skew
    from large accounts. Each month has its own table and checkpoint.
    """

    name = "customer_states"
    sources = ("order_lines",)

    def __init__(
        self, spark: SparkSession, output_dir: str, run_date: date | None = None
    ):
        run_date = run_date or date.today()
        super().__init__(spark, f"{output_dir}/{run_date:%Y-%m}")
        monotonic_cols = [*TOTAL_COLUMNS, "last_order_date"]
        self.table = KeyedTable(
            Table(spark, self.path, CUSTOMER_STATES_SCHEMA, "bucket"),
            [CUSTOMER],
            monotonic_cols,
        )
        self.hot_lines = HotLineKeys(spark, self.progress_dir)
        self._month = Period(run_date, run_date)

    @classmethod
    def for_day(cls, spark: SparkSession, output_dir: str, today: date) -> StreamJob:
        return cls(spark, output_dir, today)

    def prepare(self, order_lines: DataFrame) -> None:
        self.hot_lines.find(line=to_sales(order_lines).where(in_slice(self._month)))

    def writer(self, order_lines: DataFrame) -> DataStreamWriter:
        sales = to_sales(order_lines).where(in_slice(self._month))
        window_conditions = slice_conditions(f"{self._month.last} - month", self._month)
        line_flags = sales.where("order_line_id IS NOT NULL").selectExpr(
            CUSTOMER,
            "order_line_id",
            *(
                f"{condition} AS {window}"
                for window, condition in window_conditions.items()
            ),
        )
        salts = self.hot_lines.salts("line")
        if salts.needed:
            line_flags = (
                line_flags.withColumn("salt", salts.one(F.hash(rand())))
                .dropDuplicates()
                .drop("salt")
            )
        states = (
            line_flags.dropDuplicates()
            .unionByName(sales.select(CUSTOMER, "order_date"), allowMissingColumns=True)
            .groupBy(CUSTOMER)
            .agg(
                *(
                    count_if(window).alias(f"total_{window}")
                    for window in window_conditions
                ),
                F.max("order_date").alias("last_order_date"),
            )
            .withColumn("lifecycle_overall", lifecycle_state())
            .withColumn("bucket", pmod(xxhash64(CUSTOMER), CUSTOMER_BUCKETS))
        )
        return states.writeStream.outputMode("update").foreachBatch(self.table.apply)

    def is_outdated(self, today: date) -> bool:
        return today > self._month.end

    def result(self) -> DataFrame:
        return self.table.read().drop("bucket")
