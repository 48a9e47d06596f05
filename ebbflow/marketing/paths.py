"""Multi-touch attribution using Markov chain removal effects.

A user's path runs from the start state through their daily last-touch channels and ends in either
their first digital order or a drop-off. A channel's removal effect is the share of conversions that
would be lost if every user who reached it dropped off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead, lit, when

from ebbflow.functions.measures import ratio
from ebbflow.operators.joins import lookup_join
from ebbflow.plans.attribution import digital_orders, last_touches
from ebbflow.sources.folders import ScratchSpace

# Iteration stops once the unabsorbed probability, summed over all source states, falls below this.
TOLERANCE = 1e-14


def count_path_transitions(
    order_headers: DataFrame, web_sessions: DataFrame
) -> DataFrame:
    """Count the transitions (``steps``) from ``source`` to ``target``, and how many of them are ``conversions``.

    A null source marks the start of a path and a null target marks its end. A user has at most one
    touch per day, so the size of each window partition is bounded by the date range.
    """
    conversions = (
        digital_orders(order_headers)
        .groupBy(col("customer_id").alias("user_id"))
        .agg(F.min("order_date").alias("converted_on"))
    )
    user_window = Window.partitionBy("user_id").orderBy("attribution_date")
    visits = (
        last_touches(web_sessions)
        .where("channel_group IS NOT NULL")
        .join(conversions, "user_id", "left")
        .where("converted_on IS NULL OR attribution_date <= converted_on")
        .withColumns(
            {
                "before": lag("channel_group").over(user_window),
                "after": lead("channel_group").over(user_window),
            }
        )
    )
    transitions = visits.selectExpr("""stack(2,
            true, before, channel_group, false,
            after IS NULL, channel_group, null, converted_on IS NOT NULL
        ) AS (taken, source, target, converts)""")
    return (
        transitions.where("taken")
        .groupBy("source", "target")
        .agg(count("*").alias("steps"), count_if("converts").alias("conversions"))
    )


def compute_removal_effects(transitions: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute each channel's ``removal_effect`` and normalized ``credit_share``; null if there are no conversions.

    Removing a channel loses the paths that reach it and would have converted from there. Both
    probabilities are derived from the expected visits between states, so the chain is solved only once.
    """
    totals = transitions.groupBy("source").agg(F.sum("steps").alias("total"))
    chain = scratch.keep(
        lookup_join(transitions, totals, ["source"], "inner", nulls_match=True)
    )
    expected_visits = _compute_expected_visits(chain, scratch)
    conversion_probs = chain.where("target IS NULL").selectExpr(
        "source AS target", "conversions / total AS converts"
    )
    self_visits = when(expr("source = target"), col("visits"))
    states = scratch.keep(
        lookup_join(expected_visits, conversion_probs, ["target"])
        .groupBy(col("source").alias("channel_group"))
        .agg(
            expr("coalesce(sum(visits * converts), 0) AS converts"),
            F.sum(self_visits).alias("returns"),
        )
    )
    (baseline_conversion,) = (
        states.where("channel_group IS NULL").agg(F.sum("converts")).first()
    )
    visits_from_start = expected_visits.where("source IS NULL").selectExpr(
        "target AS channel_group", "visits"
    )
    removal_effect = ratio(
        expr("coalesce(visits, 0) / returns * converts"), lit(baseline_conversion)
    ).alias("removal_effect")
    effects = lookup_join(
        states.dropna(subset="channel_group"), visits_from_start, ["channel_group"]
    ).select("channel_group", removal_effect)
    (total_effect,) = effects.agg(F.sum("removal_effect")).first()
    return effects.withColumn(
        "credit_share", ratio("removal_effect", lit(total_effect))
    )


def _compute_expected_visits(chain: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute expected ``visits`` to ``target`` from ``source`` by repeatedly squaring the sparse transition matrix.

    Each iteration holds the expected visits within n steps and the probability (``chance``) of being at the
    target after exactly n. Each self-join doubles n, so even very long paths need few iterations.
    """
    identity = (
        chain.select("source")
        .distinct()
        .selectExpr("source", "source AS target", "0D AS chance", "1D AS visits")
    )
    terms = identity.union(
        chain.where("target IS NOT NULL").selectExpr(
            "source", "target", "steps / total", "0D"
        )
    )
    while True:
        sums = (F.sum(name).alias(name) for name in ("chance", "visits"))
        matrix = scratch.keep(terms.groupBy("source", "target").agg(*sums))
        if (matrix.agg(F.sum("chance")).first()[0] or 0) < TOLERANCE:
            return matrix
        transition_probs = matrix.where("chance > 0").selectExpr(
            "source AS target", "target AS beyond", "chance AS onward"
        )
        extended_paths = lookup_join(
            matrix, transition_probs, ["target"], "inner", nulls_match=True
        )
        terms = matrix.withColumn("chance", lit(0.0)).union(
            extended_paths.selectExpr(
                "source", "beyond", "chance * onward", "visits * onward"
            )
        )
