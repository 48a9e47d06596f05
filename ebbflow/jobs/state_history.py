"""Maintain an SCD Type 2 table of customer lifecycle states with incremental monthly merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ebbflow.functions.calendar import date_literal, month_number
from ebbflow.lifecycle.monthly import current_states
from ebbflow.lifecycle.movements import compute_state_intervals
from ebbflow.operators.activity import CUSTOMER
from ebbflow.period import Period
from ebbflow.sources.schemas import Schema
from ebbflow.sources.tables import Table, VersionedTable

STATE_HISTORY_SCHEMA: Schema = {
    CUSTOMER: "string",
    "valid_from": "date",
    "valid_to": "date",
    "lifecycle_overall": "string",
    "months": "int",
    "is_current": "boolean",
}


def history_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the state history table, partitioned by ``valid_to`` to avoid rewriting closed intervals."""
    return VersionedTable(
        spark, f"{output_dir}/state_history", STATE_HISTORY_SCHEMA, "valid_to"
    )


def rebuild(sales: DataFrame, period: Period, table: VersionedTable) -> None:
    """Overwrite the history table with the period's state intervals."""
    table.replace(table.clustered(compute_state_intervals(sales, period)))


def merge_month(sales: DataFrame, period: Period, table: Table) -> None:
    """Merge the period's last month into the history, which must end in that month or the previous one.

    The merge is idempotent: any earlier merge of the same month is rolled back first. An open
    interval is then extended if the customer's state is unchanged and closed otherwise. Any new
    state opens a new interval.
    """
    table.recover()
    previous_month, month = period.last_months(2).months
    if unexpected_months := set(
        table.partitions_of(table.read().where("is_current"))
    ) - {previous_month, month}:
        raise ValueError(
            f"cannot merge {month:%Y-%m} into a history that ends in {max(unexpected_months):%Y-%m}"
        )

    open_intervals = (
        table.read_partitions([previous_month, month])
        .where(col("valid_from") <= previous_month)
        .select(
            CUSTOMER,
            "lifecycle_overall",
            "valid_from",
            date_literal(previous_month).alias("valid_to"),
        )
    )
    states = current_states(sales, period).withColumns(
        dict.fromkeys(("valid_from", "valid_to"), date_literal(month))
    )
    merged = (
        open_intervals.unionByName(states)
        .groupBy(CUSTOMER, "lifecycle_overall")
        .agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
        .withColumn("months", month_number("valid_to") - month_number("valid_from") + 1)
        .withColumn("is_current", col("valid_to") == month)
    )
    table.rewrite_partitions(merged, [previous_month, month])
