"""The enriched order-line table: prepared lines joined with attribution and CRM interactions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from ebbflow.functions.calendar import order_periods
from ebbflow.operators.codebook import Codebook
from ebbflow.operators.joins import fan_out_join
from ebbflow.operators.placement import PARTITION_KEY, repartition_by_keys
from ebbflow.period import HISTORY_START
from ebbflow.plans.attribution import (
    CUSTOMER_DAY_KEY,
    build_latest_attributed_orders,
    get_touches,
    get_valid_orders,
    with_attribution,
)
from ebbflow.plans.sales import LINE_STRING_COLUMNS, to_sales, prepare_lines
from ebbflow.sources.schemas import CUSTOMER_ORDERS
from ebbflow.sources.warehouse import Sources

CRM_KEY = ("customer_cpf", "order_line_id")


def enrich(
    sources: Sources,
    since: date = HISTORY_START,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the enriched order lines from the four source tables.

    The aggregation and both joins share one shuffle of the lines, with strings dictionary-encoded and month and
    week dropped. ``arrange`` can repartition or sort the result in that form, with the joined strings encoded too.
    """
    codebook = Codebook.of(to_sales(sources.order_lines, since), LINE_STRING_COLUMNS)

    def encode_and_repartition(partial_lines: DataFrame) -> DataFrame:
        return repartition_by_keys(
            codebook.pack(partial_lines.drop(*order_periods())),
            ["order_line_id"],
            CUSTOMER_DAY_KEY,
        )

    lines = prepare_lines(sources.order_lines, since, arrange=encode_and_repartition)
    latest_orders = build_latest_attributed_orders(
        sources.order_headers, sources.web_sessions, since
    )
    enriched_lines = enrich_lines(lines, latest_orders, sources.crm_interactions)
    if arrange:
        enrichment_codebook = _build_enrichment_codebook(sources, since)
        enriched_lines = enrichment_codebook.unpack(
            arrange(enrichment_codebook.pack(enriched_lines))
        )
    return (
        codebook.unpack(enriched_lines)
        .withColumns(order_periods())
        .select(*CUSTOMER_ORDERS)
    )


def enrich_lines(
    lines: DataFrame, latest_orders: DataFrame, crm_interactions: DataFrame
) -> DataFrame:
    """Join attribution and CRM data to prepared lines: one row per matching interaction, or one if none match.

    Each row repeats the line's full revenue. The attribution join never fans out. Encoded strings stay encoded.
    """
    attributed_lines = with_attribution(lines, latest_orders)
    return fan_out_join(
        attributed_lines,
        _select_crm_columns(crm_interactions),
        CRM_KEY,
        scatter_by=CUSTOMER_DAY_KEY,
    ).drop(PARTITION_KEY)


def _select_crm_columns(crm_interactions: DataFrame) -> DataFrame:
    return crm_interactions.selectExpr(
        *CRM_KEY,
        "journey AS crm_journey",
        "channel AS crm_channel",
        "interaction_group AS crm_interaction_group",
    )


def _build_enrichment_codebook(sources: Sources, since: date) -> Codebook:
    """Build a codebook for the string columns joined from orders, sessions and CRM interactions."""
    origins = get_valid_orders(sources.order_headers, since).select("order_origin")
    channels = get_touches(sources.web_sessions, since).select(
        "channel_group", "campaign_non_direct"
    )
    crm_attributes = _select_crm_columns(sources.crm_interactions).drop(*CRM_KEY)
    string_values = origins.unionByName(channels, allowMissingColumns=True).unionByName(
        crm_attributes, allowMissingColumns=True
    )
    return Codebook.of(string_values, string_values.columns).only(
        string_values.columns, "joined"
    )
