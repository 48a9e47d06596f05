"""CRM experiments: holdout assignment and lift measurement between treatment and control groups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    exists,
    expr,
    isnotnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from ebbflow.lifecycle.monthly import current_states
from ebbflow.operators.activity import CUSTOMER
from ebbflow.operators.joins import lookup_join
from ebbflow.operators.ranking import with_rank
from ebbflow.period import Period
from ebbflow.plans.enrichment import CRM_KEY

TREATED = "treated"
CONTROL = "control"

# A purchase counts as a response within this many days after entering a journey.
RESPONSE_DAYS = 90


def assign_holdout_groups(
    sales: DataFrame, period: Period, control_percent: int = 10, experiment: str = ""
) -> DataFrame:
    """Assign ``control_percent`` of the customers in each current lifecycle state, rounded up, to the control group.

    Customers are ranked by a hash of their tax ID and the experiment name, so assignments are
    reproducible and independent across experiments.
    """
    customers = current_states(sales, period).withColumn(
        "lot", xxhash64(lit(experiment), CUSTOMER)
    )
    ranked = with_rank(
        customers,
        ["lifecycle_overall"],
        ["lot", CUSTOMER],
        shiftright("lot", 52),
        lit(1),
    )
    group = when(expr(f"100 * ahead < {control_percent} * total"), CONTROL).otherwise(
        TREATED
    )
    return ranked.select(
        CUSTOMER, "lifecycle_overall", group.alias("interaction_group")
    )


def get_journey_members(
    sales: DataFrame,
    crm_interactions: DataFrame,
    as_of: date,
    days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Return journey members whose response window ends by ``as_of``, with ``treated`` and ``repeated`` flags.

    ``anchor`` is the date of the customer's earliest sale linked to the journey, and ``order_dates``
    holds all their purchase dates. Customers in both the treatment and control groups are excluded.
    """
    contacts = (
        crm_interactions.where(
            isnotnull("journey") & col("interaction_group").isin(TREATED, CONTROL)
        )
        .select(
            *CRM_KEY, "journey", (col("interaction_group") == TREATED).alias("treated")
        )
        .distinct()
    )
    order_lines = sales.groupBy(*CRM_KEY).agg(F.min("order_date").alias("order_date"))
    members = (
        lookup_join(contacts, order_lines, CRM_KEY, "inner")
        .groupBy(CUSTOMER, "journey")
        .agg(
            F.min("order_date").alias("anchor"),
            F.min("treated").alias("treated"),
            F.max("treated").alias("ever"),
        )
        .where(
            (col("treated") == col("ever")) & (col("anchor") <= as_of - timedelta(days))
        )
        .drop("ever")
    )
    purchase_dates = sales.groupBy(CUSTOMER).agg(
        collect_set("order_date").alias("order_dates")
    )
    has_repeat_purchase = exists(
        "order_dates",
        lambda order_date: datediff(order_date, "anchor").between(1, days),
    )
    return lookup_join(members, purchase_dates, [CUSTOMER], "inner").withColumn(
        "repeated", has_repeat_purchase
    )


def compute_journey_lift(
    members: DataFrame,
    group_cols: Sequence[str] = ("journey",),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Compute treatment and control group sizes, repeat purchase rates and absolute lift."""
    return (
        members.groupBy(*group_cols)
        .agg(
            expr("count_if(treated) AS treated_customers"),
            expr("count_if(NOT treated) AS control_customers"),
            expr("avg(int(repeated)) FILTER (WHERE treated) AS treated_rate"),
            expr("avg(int(repeated)) FILTER (WHERE NOT treated) AS control_rate"),
            *measures,
        )
        .withColumn("lift", col("treated_rate") - col("control_rate"))
    )
