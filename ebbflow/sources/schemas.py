"""Schemas for the source tables and the two main output tables."""

from __future__ import annotations

Schema = dict[str, str]

ORDER_LINES: Schema = {
    "order_line_id": "string",
    "order_date": "date",
    "customer_id": "string",
    "customer_cpf": "string",
    "customer_gender": "string",
    "customer_birthdate": "date",
    "brand_name": "string",
    "region_name": "string",
    "store_name": "string",
    "product_category": "string",
    "payment_method": "string",
    "health_plan_name": "string",
    "fulfillment_type": "string",
    "cluster_name": "string",
    "market_segment": "string",
    "is_excluded": "boolean",
    "revenue_amount": "decimal(18,2)",
    "quantity": "bigint",
    "loaded_at": "timestamp_ntz",
}

ORDER_HEADERS: Schema = {
    "order_id": "bigint",
    "customer_id": "string",
    "created_at": "timestamp_ntz",
    "booking_channel": "string",
    "order_status": "string",
    "fulfilled_product_ids": "string",
    "ordered_product_ids": "string",
    "loaded_at": "timestamp_ntz",
}

WEB_SESSIONS: Schema = {
    "event_date": "date",
    "user_id": "string",
    "ga_session_id": "bigint",
    "channel_group": "string",
    "campaign_non_direct": "string",
    "loaded_at": "timestamp_ntz",
}

CRM_INTERACTIONS: Schema = {
    "customer_cpf": "string",
    "order_line_id": "string",
    "journey": "string",
    "channel": "string",
    "interaction_group": "string",
    "loaded_at": "timestamp_ntz",
}

CRM_SENDS: Schema = {
    "send_id": "bigint",
    "customer_cpf": "string",
    "journey": "string",
    "interaction_group": "string",
    "is_randomized": "boolean",
    "sent_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}

ORDER_CSV_LINES: Schema = {
    "record_id": "bigint",
    "file_name": "string",
    "line_number": "bigint",
    "line_text": "string",
}

SOURCE_TABLES: dict[str, Schema] = {
    "order_lines": ORDER_LINES,
    "order_headers": ORDER_HEADERS,
    "web_sessions": WEB_SESSIONS,
    "crm_interactions": CRM_INTERACTIONS,
    "crm_sends": CRM_SENDS,
    "order_csv_lines": ORDER_CSV_LINES,
}

# The fields of the flat order feed, in file order.
FLAT_ORDERS: Schema = {
    "order_line_id": "string",
    "order_id": "string",
    "order_date": "date",
    "customer_id": "string",
    "customer_cpf": "string",
    "customer_gender": "string",
    "customer_birthdate": "date",
    "brand_name": "string",
    "region_name": "string",
    "store_name": "string",
    "product_category": "string",
    "payment_method": "string",
    "health_plan_name": "string",
    "fulfillment_type": "string",
    "booking_channel": "string",
    "channel_group": "string",
    "campaign_non_direct": "string",
    "revenue_amount": "decimal(18,2)",
    "quantity": "bigint",
    "market_segment": "string",
    "is_excluded": "boolean",
    "order_status": "string",
}

CUSTOMER_ORDERS: Schema = {
    "order_month": "date",
    "order_week": "date",
    "order_date": "date",
    "order_line_id": "string",
    "customer_id": "string",
    "customer_cpf": "string",
    "gender": "string",
    "customer_birthdate": "date",
    "brand": "string",
    "region": "string",
    "store": "string",
    "product_category": "string",
    "payment_method": "string",
    "payment_detail": "string",
    "product_type": "string",
    "fulfillment_modality": "string",
    "age_bracket": "string",
    "revenue": "decimal(38,2)",
    "unit_volume": "bigint",
    "channel_group": "string",
    "campaign_non_direct": "string",
    "order_origin": "string",
    "crm_journey": "string",
    "crm_channel": "string",
    "crm_interaction_group": "string",
}

CUSTOMER_CLASSIFICATION: Schema = {
    "order_month": "date",
    "total_orders": "bigint",
    "customer_cpf": "string",
    "gender": "string",
    "customer_birthdate": "date",
    "brand": "string",
    "region": "string",
    "store": "string",
    "product_category": "string",
    "payment_method": "string",
    "payment_detail": "string",
    "product_type": "string",
    "fulfillment_modality": "string",
    "age_bracket": "string",
    "revenue": "decimal(38,2)",
    "unit_volume": "bigint",
    "channel_group": "string",
    "campaign_non_direct": "string",
    "order_origin": "string",
    "crm_journey": "string",
    "crm_channel": "string",
    "crm_interaction_group": "string",
    "analysis_month": "date",
    "lifecycle_overall": "string",
    "lifecycle_brand": "string",
    "lifecycle_payment": "string",
    "lifecycle_product": "string",
    "lifecycle_modality": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def to_cast_exprs(schema: Schema) -> list[str]:
    """Return SQL expressions that cast each column to its declared type, in schema order."""
    return [
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    ]
