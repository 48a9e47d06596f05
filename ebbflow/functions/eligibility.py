"""Eligibility rules for source rows.

Each source's checks are defined once, in order and by name: the enrichment keeps the rows that
pass them all, and the audit reports the first that a row fails. Codes are compared exactly as
stored, and a null input fails its check.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from ebbflow.period import HISTORY_START

# Reported segments, placeholder tax ids for unknown customers, and non-retail channels.
CONSUMER_SEGMENTS = ("B2C", "PREMIUM")
PLACEHOLDER_TAX_IDS = ("-2", "-1", "0")
TRADE_CHANNELS = ("PARTNER_API", "WHOLESALE")
CANCELLED = "CANCELLED"

KEPT = "kept"


def line_checks(start_date: date = HISTORY_START) -> dict[str, Column]:
    """Return the checks that an order line is a reported consumer sale to a known customer."""
    return {
        "date": col("order_date") >= start_date,
        "segment": col("market_segment").isin(*CONSUMER_SEGMENTS),
        "excluded": ~col("is_excluded"),
        "customer": ~col("customer_cpf").isin(*PLACEHOLDER_TAX_IDS),
    }


def header_checks(start_date: date = HISTORY_START) -> dict[str, Column]:
    """Return the checks that an order header is a retail order that was not cancelled."""
    return {
        "date": col("created_at") >= lit(start_date).cast("timestamp_ntz"),
        "status": col("order_status") != CANCELLED,
        "channel": ~col("booking_channel").isin(*TRADE_CHANNELS),
    }


def session_checks(start_date: date = HISTORY_START) -> dict[str, Column]:
    """Return the checks that a web session can be attributed, which requires a signed-in user."""
    return {
        "date": col("event_date") >= start_date,
        "customer": col("user_id").isNotNull(),
    }


def passes_all_checks(checks: dict[str, Column]) -> Column:
    """Return a predicate for the rows that pass every check."""
    return reduce(and_, checks.values())


def outcome(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that a row fails, or ``'kept'`` if it passes all of them."""
    failures = [when(~check.eqNullSafe(True), name) for name, check in checks.items()]
    return coalesce(*failures, lit(KEPT))
