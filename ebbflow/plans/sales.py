"""Transform raw order lines into sales: eligible lines with reporting column names and attributes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.functions import attributes
from ebbflow.functions.calendar import month_number, order_periods
from ebbflow.functions.eligibility import line_checks, passes_all_checks
from ebbflow.functions.measures import MONEY_TYPE
from ebbflow.period import HISTORY_START
from ebbflow.sources.warehouse import read_source

REPORTING_NAMES = {
    "customer_gender": "gender",
    "brand_name": "brand",
    "region_name": "region",
    "store_name": "store",
    "revenue_amount": "revenue",
    "quantity": "unit_volume",
}

# Grouping key: partial lines that match on all these columns are aggregated into one prepared line.
LINE_GRAIN = (
    "order_month",
    "order_week",
    "order_date",
    "order_line_id",
    "customer_id",
    "customer_cpf",
    "gender",
    "customer_birthdate",
    "brand",
    "region",
    "store",
    "product_category",
    "payment_method",
    "payment_detail",
    "product_type",
    "fulfillment_modality",
    "age_bracket",
)

# The low-cardinality string columns in LINE_GRAIN.
LINE_STRING_COLUMNS = ("gender", *LINE_GRAIN[LINE_GRAIN.index("brand") :])


def filter_eligible_lines(
    order_lines: DataFrame, since: date = HISTORY_START
) -> DataFrame:
    """Filter to reportable consumer sales with a known customer, keeping the source schema."""
    return order_lines.where(passes_all_checks(line_checks(since)))


def to_sales(order_lines: DataFrame, since: date = HISTORY_START) -> DataFrame:
    """Return eligible lines with calendar, payment, product, modality and age attributes.

    This is the ``sales`` input used by every report; ``month`` is the month index of the order date.
    Nothing is aggregated, so Spark can prune the source and derived columns a report does not use.
    """
    derived_columns = {
        "month": month_number("order_date"),
        **order_periods(),
        "payment_detail": attributes.payment_detail(),
        "product_type": attributes.product_type(),
        "fulfillment_modality": attributes.fulfillment_modality(),
        "age_bracket": attributes.age_bracket(),
    }
    return (
        filter_eligible_lines(order_lines, since)
        .withColumns(derived_columns)
        .withColumnsRenamed(REPORTING_NAMES)
    )


def read_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read order lines from a source directory and transform them into sales."""
    return to_sales(read_source(spark, source_dir, "order_lines"))


def prepare_lines(
    order_lines: DataFrame,
    since: date = HISTORY_START,
    also_by: Sequence[str] = (),
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Sum sales revenue and units by ``LINE_GRAIN`` and any extra ``also_by`` columns.

    ``arrange`` can encode, filter or repartition rows before aggregation. Its output determines the result's columns.
    """
    partial_lines = arrange(
        to_sales(order_lines, since).select(
            *LINE_GRAIN, *also_by, "revenue", "unit_volume"
        )
    )
    grouped_lines = partial_lines.groupBy(
        *(
            name
            for name in partial_lines.columns
            if name not in ("revenue", "unit_volume")
        )
    )
    return grouped_lines.agg(
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.sum("unit_volume").alias("unit_volume"),
    )
