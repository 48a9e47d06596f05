"""Last-touch attribution: from web sessions to orders, and from orders to their lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from ebbflow.functions import attributes
from ebbflow.functions.attributes import (
    APP,
    CALL_CENTER,
    DIGITAL,
    IN_STORE,
    UNIDENTIFIED,
)
from ebbflow.functions.eligibility import (
    header_checks,
    passes_all_checks,
    session_checks,
)
from ebbflow.operators.joins import lookup_join, with_totals
from ebbflow.operators.placement import repartition_by_keys
from ebbflow.operators.ranking import get_latest_per_key
from ebbflow.period import HISTORY_START

# Keep the latest session per user and day; channel and campaign break ties between duplicate sessions.
TOUCH_KEY = ("user_id", "attribution_date")
TOUCH_ORDER = ("ga_session_id", "channel_group", "campaign_non_direct")

# Keep the latest order per line; the remaining columns break ties between same-day rebookings.
LATEST_ORDER_SORT_COLUMNS = (
    "order_date",
    "order_id",
    "channel_group",
    "campaign_non_direct",
    "order_origin",
)

# Fallback key for order lines with a null id.
CUSTOMER_DAY_KEY = ("customer_cpf", "order_date")


def get_touches(web_sessions: DataFrame, since: date = HISTORY_START) -> DataFrame:
    """Return the sessions of signed-in users, the candidates for each day's last touch."""
    signed_in_sessions = web_sessions.where(passes_all_checks(session_checks(since)))
    return signed_in_sessions.withColumnRenamed(
        "event_date", "attribution_date"
    ).select(*TOUCH_KEY, *TOUCH_ORDER)


def last_touches(web_sessions: DataFrame, since: date = HISTORY_START) -> DataFrame:
    """Return the latest session per user and day, so attribution joins never duplicate orders."""
    return get_latest_per_key(get_touches(web_sessions, since), TOUCH_KEY, TOUCH_ORDER)


def get_valid_orders(
    order_headers: DataFrame, since: date = HISTORY_START
) -> DataFrame:
    """Return non-cancelled retail order records with ``order_date`` and ``order_origin`` added."""
    valid_orders = order_headers.where(passes_all_checks(header_checks(since)))
    return valid_orders.withColumns(
        {"order_date": to_date("created_at"), "order_origin": attributes.order_origin()}
    )


def digital_orders(order_headers: DataFrame, since: date = HISTORY_START) -> DataFrame:
    """Return the id, customer and date of valid digital orders. Reloaded records are not deduplicated."""
    digital_headers = get_valid_orders(order_headers, since).where(
        col("order_origin") == DIGITAL
    )
    return digital_headers.select("order_id", "customer_id", "order_date")


def with_same_day_touch(orders: DataFrame, daily_touches: DataFrame) -> DataFrame:
    """Add the raw channel and campaign of the customer's last touch on the order date, plus ``has_touch``."""
    touch_lookup = daily_touches.selectExpr(
        "user_id AS customer_id",
        "attribution_date AS order_date",
        "channel_group",
        "campaign_non_direct",
        "true AS has_touch",
    )
    return lookup_join(orders, touch_lookup, ["customer_id", "order_date"]).fillna(
        False, "has_touch"
    )


def reported_channel() -> Column:
    """Return the touch channel, defaulting to ``UNIDENTIFIED`` for digital orders without one."""
    return coalesce("channel_group", lit(UNIDENTIFIED))


def explode_order_lines(
    order_headers: DataFrame, since: date = HISTORY_START
) -> DataFrame:
    """Explode each valid order record into one row per line id, named ``product_order_id``."""
    line_id = explode(attributes.listed_line_ids()).alias("product_order_id")
    return get_valid_orders(order_headers, since).select(
        "order_date", "customer_id", "order_id", "order_origin", line_id
    )


def get_distinct_order_lines(
    order_headers: DataFrame, since: date = HISTORY_START
) -> DataFrame:
    """Deduplicate the output of :func:`explode_order_lines`, partitioned by the attribution join key."""
    return repartition_by_keys(
        explode_order_lines(order_headers, since),
        ["customer_id", "order_date"],
        scatter_by=["order_id"],
    ).distinct()


def attribute_lines(exploded_lines: DataFrame, daily_touches: DataFrame) -> DataFrame:
    """Attribute order lines to the channel and campaign of the last touch on their order date.

    Only digital orders get a channel, while the campaign is kept for every origin.
    """
    return _select_attribution_columns(
        with_same_day_touch(exploded_lines, daily_touches)
    )


def _select_attribution_columns(lines_with_touch: DataFrame) -> DataFrame:
    is_digital = col("order_origin") == DIGITAL
    return lines_with_touch.select(
        "order_date",
        "customer_id",
        "order_id",
        "campaign_non_direct",
        "product_order_id",
        when(is_digital, APP).otherwise(CALL_CENTER).alias("booking_origin_type"),
        when(is_digital, reported_channel()).alias("channel_group"),
        "order_origin",
    )


def get_latest_order_per_line(attributed_lines: DataFrame) -> DataFrame:
    """Return the latest attributed order for each line id."""
    candidates = attributed_lines.select(
        "product_order_id",
        "order_id",
        "order_date",
        "order_origin",
        "channel_group",
        "campaign_non_direct",
    )
    return get_latest_per_key(
        candidates, ["product_order_id"], LATEST_ORDER_SORT_COLUMNS
    )


def build_latest_attributed_orders(
    order_headers: DataFrame, web_sessions: DataFrame, since: date = HISTORY_START
) -> DataFrame:
    """Return the latest valid order and its attribution for each line id in the order headers.

    Orders and sessions are unioned so that one shuffle by customer and day both selects and attaches the last touch.
    """
    partition_keys = ["customer_id", "order_date"]
    sessions = get_touches(web_sessions, since).withColumnsRenamed(
        dict(zip(TOUCH_KEY, partition_keys))
    )
    lines_and_sessions = explode_order_lines(order_headers, since).unionByName(
        sessions, allowMissingColumns=True
    )
    is_session = isnull("product_order_id")
    last_touch = F.max(when(is_session, struct(*TOUCH_ORDER)))
    lines_with_touch = with_totals(
        repartition_by_keys(
            lines_and_sessions, partition_keys, scatter_by=["order_id"]
        ),
        partition_keys,
        {"touch": last_touch},
    ).where(~is_session)
    return get_latest_order_per_line(
        _select_attribution_columns(
            lines_with_touch.drop(*TOUCH_ORDER).select("*", "touch.*")
        )
    )


def with_attribution(
    lines: DataFrame,
    latest_orders: DataFrame,
    scatter_by: Sequence[str] = CUSTOMER_DAY_KEY,
) -> DataFrame:
    """Add channel, campaign and origin to order lines. Unmatched lines default to in-store.

    Lines with a null id are distributed across partitions by the ``scatter_by`` columns to avoid skew.
    """
    attribution_lookup = latest_orders.selectExpr(
        "product_order_id AS order_line_id",
        "channel_group",
        "campaign_non_direct",
        "order_origin",
    )
    # In-store orders without a touch give the same result as no match, so filter them out before the join.
    attribution_lookup = attribution_lookup.where(
        f"order_origin != '{IN_STORE}' OR coalesce(channel_group, campaign_non_direct) IS NOT NULL"
    )
    return lookup_join(
        lines, attribution_lookup, ["order_line_id"], scatter_by=scatter_by
    ).fillna(IN_STORE, "order_origin")
