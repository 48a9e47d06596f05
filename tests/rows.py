"""Factories for source rows. All customers, tax IDs and orders are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ebbflow.sources.schemas import SOURCE_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}


def line(line_id: str | None, day: str, customer: str = "ana", **overrides) -> dict:
    """Build an eligible order line loaded on its order date."""
    return {
        "order_line_id": line_id,
        "order_date": day,
        "customer_id": f"account of {customer}",
        "customer_cpf": customer,
        "customer_gender": "F",
        "customer_birthdate": "1990-05-05",
        "brand_name": "North",
        "region_name": "Coast",
        "store_name": "Pier",
        "product_category": "Supplement",
        "payment_method": "credit_card",
        "fulfillment_type": "Counter",
        "market_segment": "B2C",
        "is_excluded": False,
        "revenue_amount": "10.00",
        "quantity": 1,
        "loaded_at": day,
    } | overrides


def header(
    order_id: int, day: str, line_ids: str | None, customer: str = "ana", **overrides
) -> dict:
    """Build the header of a valid digital order."""
    return {
        "order_id": order_id,
        "customer_id": f"account of {customer}",
        "created_at": day,
        "booking_channel": "DIGITAL",
        "order_status": "FULFILLED",
        "ordered_product_ids": line_ids,
        "loaded_at": day,
    } | overrides


def visit(
    session_id: int | None,
    day: str,
    channel: str | None,
    customer: str = "ana",
    **overrides,
) -> dict:
    """Build a web session for a signed-in user."""
    return {
        "event_date": day,
        "user_id": f"account of {customer}",
        "ga_session_id": session_id,
        "channel_group": channel,
        "loaded_at": day,
    } | overrides


def make_interaction(
    line_id: str | None, day: str, customer: str = "ana", **overrides
) -> dict:
    """Build a CRM interaction linked to an order line."""
    return {
        "customer_cpf": customer,
        "order_line_id": line_id,
        "journey": "welcome",
        "channel": "mail",
        "interaction_group": "treated",
        "loaded_at": day,
    } | overrides


def make_send(
    customer: str, day: str, journey: str, is_treated: bool, **overrides
) -> dict:
    """Build a campaign send whose group assignment is marked as randomized."""
    return {
        "customer_cpf": customer,
        "journey": journey,
        "interaction_group": "treated" if is_treated else "control",
        "is_randomized": True,
        "sent_at": day,
        "loaded_at": day,
    } | overrides


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the source schema. Dates and amounts may be strings; missing columns are null."""
    columns = {}
    for name, data_type in SOURCE_TABLES[table_name].items():
        values = [row.get(name) for row in rows]
        typed_values = [
            (
                STRING_PARSERS[data_type](value)
                if data_type in STRING_PARSERS and isinstance(value, str)
                else value
            )
            for value in values
        ]
        columns[name] = pa.array(typed_values, ARROW_TYPES[data_type])
    return pa.table(columns)


def make_source_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from rows using the source table's schema."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SOURCE_TABLES[table_name].items()
    )
    return spark.createDataFrame(make_arrow_table(table_name, rows), schema)


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write every source table as Parquet. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            source_dir / f"{table_name}.parquet",
        )
    return str(source_dir)


def write_landing_files(landing: Path, **tables: list[dict]) -> str:
    """Add one Parquet file to the landing directory of each given source table."""
    for table_name, rows in tables.items():
        table_dir = landing / table_name
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(landing)
