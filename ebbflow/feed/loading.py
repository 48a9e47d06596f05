"""Ingestion of the flat order feed and conversion to the main pipeline's schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, when

from ebbflow.feed.parsing import accepted, parse_lines, get_rejected_lines
from ebbflow.functions.attributes import DIGITAL, IN_STORE, order_origin
from ebbflow.functions.eligibility import header_checks, passes_all_checks
from ebbflow.plans.attribution import reported_channel
from ebbflow.plans.sales import prepare_lines
from ebbflow.sources import schemas
from ebbflow.sources.schemas import to_cast_exprs
from ebbflow.sources.tables import create_empty_df, store_all
from ebbflow.sources.warehouse import Sources


def ingest(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to the typed table ``flat_orders`` and invalid ones to a quarantine table; return both."""
    parsed = parse_lines(lines)
    tables = {
        "flat_orders": accepted(parsed),
        "quarantine/order_csv_lines": get_rejected_lines(parsed),
    }
    flat_orders, quarantined = store_all(tables, output_dir).values()
    return flat_orders, quarantined


def to_order_lines(flat_orders: DataFrame) -> DataFrame:
    """Convert flat orders to order lines. The feed has no outlet type, and ``loaded_at`` is set to the order date."""
    missing_columns = {"cluster_name": lit(None), "loaded_at": col("order_date")}
    return flat_orders.withColumns(missing_columns).selectExpr(
        *to_cast_exprs(schemas.ORDER_LINES)
    )


def to_customer_orders(flat_orders: DataFrame) -> DataFrame:
    """Convert flat orders to the enriched table's schema, using each row's own channel and campaign.

    As in the warehouse, only digital orders have a channel, and a cancelled or trade order counts
    as sold in store. The feed has no CRM interactions.
    """
    orders = flat_orders.withColumns(
        {"cluster_name": lit(None).cast("string"), "created_at": col("order_date")}
    )
    is_valid = passes_all_checks(header_checks())
    attribution = {
        "channel_group": when(
            is_valid & (order_origin() == DIGITAL), reported_channel()
        ),
        "campaign_non_direct": when(is_valid, col("campaign_non_direct")),
        "order_origin": when(is_valid, order_origin()).otherwise(IN_STORE),
    }
    lines = prepare_lines(orders.withColumns(attribution), also_by=list(attribution))
    missing_columns = {
        name: lit(None) for name in schemas.CUSTOMER_ORDERS if name not in lines.columns
    }
    return lines.withColumns(missing_columns).selectExpr(
        *to_cast_exprs(schemas.CUSTOMER_ORDERS)
    )


def to_sources(flat_orders: DataFrame) -> Sources:
    """Convert flat orders to the four source tables, so that every job in the main pipeline can run on them.

    Each row becomes an order line, a header listing that line, and a session if it has a channel. The trailing
    digits of its order id become the order and session ids. The pipeline then applies same-day last-touch
    attribution; :func:`to_customer_orders` preserves each row's own attribution instead.
    """
    orders = flat_orders.withColumns(
        {
            "order_id": regexp_extract("order_id", r"\d{1,18}\z", 0).try_cast("bigint"),
            "loaded_at": col("order_date"),
        }
    ).fillna(0, "order_id")
    headers = orders.selectExpr(
        "*",
        "order_date AS created_at",
        "null AS fulfilled_product_ids",
        "order_line_id AS ordered_product_ids",
    )
    sessions = orders.where("channel_group IS NOT NULL").selectExpr(
        "*",
        "order_date AS event_date",
        "customer_id AS user_id",
        "order_id AS ga_session_id",
    )
    return Sources(
        to_order_lines(flat_orders),
        headers.selectExpr(*to_cast_exprs(schemas.ORDER_HEADERS)),
        sessions.selectExpr(*to_cast_exprs(schemas.WEB_SESSIONS)),
        create_empty_df(flat_orders.sparkSession, schemas.CRM_INTERACTIONS),
    )
