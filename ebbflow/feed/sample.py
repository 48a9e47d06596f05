"""Synthetic flat orders for demos and load tests, for any number of customers.

Every value is a function of the seed and the row's key, so the output is independent of partitioning
and deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    format_string,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ebbflow.functions import attributes
from ebbflow.functions.calendar import date_literal
from ebbflow.period import REPORTING_PERIOD, Period
from ebbflow.sources.schemas import FLAT_ORDERS, to_cast_exprs

# Values to sample from: tuples are sampled uniformly, dictionaries by weight.
BRANDS = ("Brightwell", "Corner Care", "Fitworks")
REGIONS = ("Coast", "Highlands", "Islands", "Plains", "Valley")
NUM_STORES = 30
GENDERS = ("F", "M", "U")
CATEGORIES = (
    "Device / Scales",
    "Device / Trackers",
    "Service / Coaching",
    "Service / Dietetics",
    "Supplement / Minerals",
    "Supplement / Shakes",
)
HEALTH_PLANS = ("Basic Plan", "Family Plan", "Senior Plan")
CHANNELS = (
    "Affiliates",
    "Newsletter",
    "Search Ads",
    "Search Unpaid",
    "Social Posts",
    "Typed Address",
    "Unidentified",
)
CAMPAIGNS = {
    "autumn_sale": 1,
    "loyalty_mail": 1,
    "spring_launch": 1,
    "summer_fit": 1,
    None: 3,
}
ORDERS_PER_CUSTOMER = {1: 30, 2: 20, 3: 15, 4: 10, 5: 8, 6: 6, 8: 5, 10: 4, 12: 2}
BOOKING_CHANNELS = {"DIGITAL": 55, "CALL_CENTER": 25, "IN_STORE": 20}
SEGMENTS = {"B2C": 80, "PREMIUM": 20}
STATUSES = {"FULFILLED": 99, "CANCELLED": 1}

# Ranges for customer age, quantity, and price per product type.
AGE_RANGE = (18, 80)
QUANTITY_RANGE = (1, 5)
PRICE_RANGES = {"SUPPLEMENT": (20, 150), "SERVICE": (80, 350), "DEVICE": (150, 800)}


class _DeterministicSampler:
    """Generate independent, reproducible pseudorandom values for rows identified by ``keys``."""

    def __init__(self, seed: int, *keys: str):
        self._seed = seed
        self._keys = keys
        self._draws = 0

    def between(self, low: int, high: int) -> Column:
        self._draws += 1
        return low + pmod(
            xxhash64(lit(self._seed), lit(self._draws), *self._keys),
            lit(high - low + 1),
        )

    def day(self, start: date, end: date) -> Column:
        return date_add(
            date_literal(start), self.between(0, (end - start).days).cast("int")
        )

    def one_of(self, values: Sequence | Mapping) -> Column:
        weights = values if isinstance(values, Mapping) else dict.fromkeys(values, 1)
        draw = self.between(1, sum(weights.values()))
        choice = lit(None)
        for value, cumulative_weight in reversed(
            list(zip(weights, accumulate(weights.values())))
        ):
            choice = when(draw <= cumulative_weight, value).otherwise(choice)
        return choice


def generate_sample_orders(
    spark: SparkSession,
    num_customers: int = 800,
    seed: int = 42,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Generate single-line orders in the feed's schema: 3.35 per customer on average, uniform over the period."""
    customer_sampler = _DeterministicSampler(seed, "id")
    order_sampler = _DeterministicSampler(seed, "id", "visit")
    store_number = customer_sampler.between(1, NUM_STORES)
    max_birthdate, min_birthdate = (
        period.end - timedelta(days=365 * years) for years in AGE_RANGE
    )
    customers = spark.range(num_customers).withColumns(
        {
            "customer_id": format_string("CUST_%05d", "id"),
            # A multiplier coprime to 10 scatters the tax ids and keeps them unique.
            "customer_cpf": format_string(
                "%011d", pmod(col("id") * 87_654_319 + seed, lit(10**11))
            ),
            "customer_gender": customer_sampler.one_of(GENDERS),
            "customer_birthdate": customer_sampler.day(min_birthdate, max_birthdate),
            "brand_name": customer_sampler.one_of(BRANDS),
            "region_name": lit(list(REGIONS))[store_number % len(REGIONS)],
            "store_name": format_string("Store_%03d", store_number),
        }
    )
    order_number = col("id") * max(ORDERS_PER_CUSTOMER) + col("visit")
    payment = order_sampler.one_of(
        (*attributes.NAMED_PAYMENT_METHODS, attributes.PLAN_PAYMENT_METHOD)
    )
    channel = order_sampler.one_of(BOOKING_CHANNELS)
    visits = explode(sequence(lit(1), customer_sampler.one_of(ORDERS_PER_CUSTOMER)))
    orders = customers.withColumn("visit", visits).withColumns(
        {
            "order_line_id": format_string("OL_%07d", order_number),
            "order_id": format_string("ORD_%07d", order_number),
            "order_date": order_sampler.day(period.start, period.end),
            "product_category": order_sampler.one_of(CATEGORIES),
            "payment_method": payment,
            "health_plan_name": when(
                payment == attributes.PLAN_PAYMENT_METHOD,
                order_sampler.one_of(HEALTH_PLANS),
            ),
            "fulfillment_type": order_sampler.one_of(
                (attributes.HOME_DELIVERY, attributes.IN_STORE_PICKUP)
            ),
            "booking_channel": channel,
            "channel_group": when(
                channel == attributes.DIGITAL, order_sampler.one_of(CHANNELS)
            ),
            "campaign_non_direct": when(
                channel == attributes.DIGITAL, order_sampler.one_of(CAMPAIGNS)
            ),
            "quantity": order_sampler.between(*QUANTITY_RANGE),
            "market_segment": order_sampler.one_of(SEGMENTS),
            "is_excluded": lit(False),
            "order_status": order_sampler.one_of(STATUSES),
        }
    )
    price_cents = [
        when(
            attributes.product_type() == product_type,
            order_sampler.between(100 * low, 100 * high),
        )
        for product_type, (low, high) in PRICE_RANGES.items()
    ]
    return orders.withColumn("revenue_amount", coalesce(*price_cents) / 100).selectExpr(
        *to_cast_exprs(FLAT_ORDERS)
    )
