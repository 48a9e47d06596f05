"""Reporting attributes derived from the columns of order lines and order headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, split

ERROR = "error"
UNIDENTIFIED = "Unidentified"

# Payment methods reported under their own name, and the one reported by plan name.
NAMED_PAYMENT_METHODS = ("credit_card", "store_wallet")
PLAN_PAYMENT_METHOD = "health_plan"

# Product types, in order of precedence when a category matches more than one.
PRODUCT_TYPES = ("SUPPLEMENT", "DEVICE", "SERVICE")
OTHER_PRODUCT_TYPE = "OTHER"

HOME_DELIVERY = "HOME_DELIVERY"
IN_STORE_PICKUP = "IN_STORE_PICKUP"

DIGITAL = "DIGITAL"
CALL_CENTER = "CALL_CENTER"
IN_STORE = "IN_STORE"
APP = "APP"

# Minimum age of each bracket, mapped to its dashboard label.
AGE_BRACKETS = {
    0: "00–04",
    5: "05–09",
    10: "10–16",
    17: "17–21",
    22: "22–28",
    29: "29–35",
    36: "36–45",
    46: "46–59",
    60: "60–89",
    90: "90+",
}


def payment_detail() -> Column:
    """Return the uppercased payment method, the plan name for health plans, or ``'error'`` if unrecognised."""
    when_clauses = " ".join(
        f"WHEN '{method}' THEN '{method.upper()}'" for method in NAMED_PAYMENT_METHODS
    )
    return expr(
        f"CASE lower(payment_method) {when_clauses} WHEN '{PLAN_PAYMENT_METHOD}' THEN health_plan_name ELSE '{ERROR}' END"
    )


def product_type() -> Column:
    """Return the highest-precedence product type that the category contains (case-insensitive)."""
    when_clauses = " ".join(
        f"WHEN contains(lower(product_category), '{name.lower()}') THEN '{name}'"
        for name in PRODUCT_TYPES
    )
    return expr(f"CASE {when_clauses} ELSE '{OTHER_PRODUCT_TYPE}' END")


def fulfillment_modality() -> Column:
    """Return home delivery if the fulfillment type or outlet type indicates it, otherwise pickup."""
    is_home_delivery = "contains(lower(fulfillment_type), 'delivery') OR contains(lower(cluster_name), 'home')"
    return expr(f"if({is_home_delivery}, '{HOME_DELIVERY}', '{IN_STORE_PICKUP}')")


def age_bracket() -> Column:
    """Return the bracket for the age that the customer reaches in the order's calendar year."""
    age = "year(order_date) - year(customer_birthdate)"
    when_clauses = " ".join(
        f"WHEN {age} >= {min_age} THEN '{label}'"
        for min_age, label in reversed(AGE_BRACKETS.items())
    )
    return expr(f"CASE {when_clauses} ELSE '{ERROR}' END")


def order_origin() -> Column:
    """Classify the booking channel as digital or call centre (case-insensitive), defaulting to in store."""
    channel = "upper(booking_channel)"
    return expr(
        f"if({channel} IN ('{DIGITAL}', '{CALL_CENTER}'), {channel}, '{IN_STORE}')"
    )


def listed_line_ids() -> Column:
    """Return an order's fulfilled line ids, falling back to the ordered ids if null."""
    return split(coalesce("fulfilled_product_ids", "ordered_product_ids"), ";")
