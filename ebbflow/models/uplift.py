"""Uplift model that estimates the effect of each CRM journey on repeat purchases.

A *trial* is a campaign message that was randomly sent (treatment) or withheld (control). Its outcome
is whether the customer purchased in the following 90 days. Two linear models are fitted per journey
on purchase history features: one for the outcome, and one for the treatment effect, or *uplift*
(the R-learner of Nie and Wager, 2021).

Effects are small relative to the noise, so each journey's effect model uses a cross-validated ridge
penalty. It shrinks to a constant effect if differences between customers do not generalize.
Spark aggregates the trials into Gram matrices per journey, which are sufficient statistics for the fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    col,
    date_add,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from ebbflow.functions.attributes import (
    HOME_DELIVERY,
    NAMED_PAYMENT_METHODS,
    PLAN_PAYMENT_METHOD,
    PRODUCT_TYPES,
)
from ebbflow.marketing.experiments import (
    CONTROL,
    RESPONSE_DAYS,
    TREATED,
    compute_journey_lift,
)
from ebbflow.operators.activity import CUSTOMER, aggregate_daily_purchases
from ebbflow.operators.joins import lookup_join
from ebbflow.operators.ranking import get_top_n_per_group, with_rank_by
from ebbflow.sources.folders import ScratchSpace

# Lookback window, in months, for identifying active customers and computing their features.
ACTIVE_MONTHS = 24

# SQL conditions for the boolean features of a customer's daily purchases.
CUSTOMER_FEATURES = {
    **{
        f"by_{name}": f"lower(payment_method) = '{name}'"
        for name in (*NAMED_PAYMENT_METHODS, PLAN_PAYMENT_METHOD)
    },
    **{f"has_{name.lower()}": f"product_type = '{name}'" for name in PRODUCT_TYPES},
    "at_home": f"fulfillment_modality = '{HOME_DELIVERY}'",
    "premium": "market_segment = 'PREMIUM'",
}

# Model terms, aggregated over a customer's purchase days. All are boolean, so outlier accounts cannot dominate the fit.
MODEL_TERMS = (
    "true",
    *(f"min(days_ago) <= {days}" for days in (30, 90, 180, 365)),
    *(f"count(days_ago) >= {days}" for days in (2, 4, 8, 16)),
    *(f"bool_or({name} AND days_ago IS NOT NULL)" for name in CUSTOMER_FEATURES),
    *(
        f"2 * count_if({name} AND days_ago IS NOT NULL) > count(days_ago)"
        for name in CUSTOMER_FEATURES
    ),
)

# Candidate penalties, expressed as the prior sample size (in trials) favoring no difference between customers.
RIDGE_PENALTIES = (1e12, 30_000, 10_000, 3000, 1000, 300, 100, 30)
NUM_FOLDS = 5


def get_randomized_sends(crm_sends: DataFrame) -> DataFrame:
    """Return the deduplicated randomized sends as customer, ``journey``, ``day`` and ``treated``."""
    randomized = crm_sends.where(
        col("is_randomized") & col("interaction_group").isin(TREATED, CONTROL)
    )
    sends = randomized.selectExpr(
        CUSTOMER,
        "journey",
        "date(sent_at) AS day",
        f"interaction_group = '{TREATED}' AS treated",
    )
    return sends.dropna().distinct()


class UpliftModel:
    """Per-journey uplift models fitted on the trials completed by ``cutoff``. Later data does not affect the fit."""

    def __init__(
        self,
        sales: DataFrame,
        crm_sends: DataFrame,
        cutoff: date,
        scratch: ScratchSpace,
    ):
        self._cutoff, self._scratch = cutoff, scratch
        features = [
            expr(f"bool_or(({condition}) <=> true) AS {name}")
            for name, condition in CUSTOMER_FEATURES.items()
        ]
        self._days, self._sends = scratch.keep_all(
            aggregate_daily_purchases(sales, features), get_randomized_sends(crm_sends)
        )

        fold = pmod(xxhash64(CUSTOMER), lit(NUM_FOLDS)).alias("fold")
        trials = self._trials(self._sends, cutoff).select(
            "journey", fold, "treated", "terms", "repeated"
        )
        partial_sums = trials.mapInPandas(
            _compute_partial_gram_matrices, "journey string, cell long, total long"
        ).groupBy("journey", "cell")
        per_journey = partial_sums.agg(F.sum("total").alias("total")).groupBy("journey")
        self._journeys = scratch.keep(
            per_journey.applyInPandas(
                _fit_journey_models,
                "journey string, outcome array<double>, effect array<double>",
            )
        )

    def targets(self) -> DataFrame:
        """Predict each active customer's purchase probability with and without each journey, sent the day after the cutoff."""
        indexed_journeys = with_rank_by(
            self._journeys, lit(0), ["journey"]
        ).withColumnRenamed("ahead", "slot")
        journeys, num_journeys = self._scratch.keep_counted(indexed_journeys)
        customers = self._days.select(
            CUSTOMER, lit(self._cutoff + timedelta(1)).alias("day")
        ).distinct()
        candidates = self._described(customers).withColumn(
            "slot", expr(f"explode(sequence(0L, {num_journeys - 1}))")
        )
        scored = _predict_probabilities(
            lookup_join(candidates, journeys, ["slot"], "inner")
        )
        return scored.select(
            CUSTOMER, "journey", "control_probability", "treated_probability", "uplift"
        )

    def next_best_journeys(self) -> DataFrame:
        """Return each active customer's highest-uplift journey and its uplift; both null if no uplift is positive."""
        best_journeys = get_top_n_per_group(
            self.targets().where("uplift > 0"),
            [CUSTOMER],
            [desc("uplift"), asc("journey")],
            1,
        )
        lookback_start = add_months(lit(self._cutoff + timedelta(1)), -ACTIVE_MONTHS)
        customers = (
            self._days.where(col("order_date").between(lookback_start, self._cutoff))
            .select(CUSTOMER)
            .distinct()
        )
        return customers.join(
            best_journeys.select(CUSTOMER, "journey", "uplift"), CUSTOMER, "left"
        )

    def validation(self, as_of: date, num_bands: int = 4) -> DataFrame:
        """Compare predicted and observed lift on post-cutoff trials, per quantile ``band`` of descending uplift."""
        holdout_trials = self._trials(
            self._sends.where(col("day") > self._cutoff), as_of
        )
        scored = _predict_probabilities(
            lookup_join(holdout_trials, self._journeys, ["journey"], "inner")
        )
        keys = [CUSTOMER, "journey", "day", "treated"]
        scored = self._scratch.keep(scored.select(*keys, "repeated", "uplift"))
        ranked = with_rank_by(scored, -floor(col("uplift") * 1000), keys)
        banded = ranked.withColumn(
            "band", expr(f"int(1 + {num_bands} * ahead div total)")
        )
        variance = " + ".join(
            f"{group}_rate * (1 - {group}_rate) / {group}_customers"
            for group in (TREATED, CONTROL)
        )
        lifts = compute_journey_lift(
            banded, ["band"], [avg("uplift").alias("predicted_lift")]
        )
        return lifts.withColumn(
            "standard_error", when(isnotnull("lift"), sqrt(expr(variance)))
        )

    def _trials(self, sends: DataFrame, as_of: date) -> DataFrame:
        """Return the sends to active customers whose outcome is known by ``as_of``, with their features and outcome."""
        completed_sends = sends.where(col("day") <= as_of - timedelta(RESPONSE_DAYS))
        features = self._described(completed_sends.select(CUSTOMER, "day").distinct())
        return completed_sends.join(features, [CUSTOMER, "day"])

    def _described(self, customer_days: DataFrame) -> DataFrame:
        """Compute the features (``terms``) and outcome (``repeated``) of customers active before their ``day``.

        Both sides of the join have at most one row per customer and day, so the number of days bounds the fan-out.
        """
        window_start = add_months("day", -ACTIVE_MONTHS)
        window_end = date_add("day", RESPONSE_DAYS)
        return (
            customer_days.join(self._days, CUSTOMER)
            .where(col("order_date").between(window_start, window_end))
            .withColumn(
                "days_ago",
                expr("if(order_date < day, datediff(day, order_date), null)"),
            )
            .groupBy(CUSTOMER, "day")
            .agg(
                expr(f"array({', '.join(MODEL_TERMS)}) AS terms"),
                expr("bool_or(order_date > day) AS repeated"),
                expr("count(days_ago) > 0 AS active"),
            )
            .where("active")
        )


def _predict_probabilities(df: DataFrame) -> DataFrame:
    """Score each row's ``terms`` with its journey's outcome and effect models, clipping both probabilities to [0, 1]."""

    def build_prediction_sql(coef_col: str) -> str:
        return " + ".join(
            f"if(terms[{index}], {coef_col}[{index}], 0)"
            for index in range(len(MODEL_TERMS))
        )

    with_uplift = df.withColumn(
        "uplift", expr(f"greatest(least({build_prediction_sql('effect')}, 1), -1)")
    )
    control = expr(
        f"greatest(least({build_prediction_sql('outcome')} - uplift / 2, 1, 1 - uplift), 0, -uplift)"
    )
    treated = expr("least(control_probability + uplift, 1)")
    return with_uplift.withColumn("control_probability", control).withColumn(
        "treated_probability", treated
    )


_GRAM_SHAPE = (NUM_FOLDS, 2, len(MODEL_TERMS) + 1, len(MODEL_TERMS) + 1)


def _compute_partial_gram_matrices(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield a partition's Gram matrices of terms and outcome per journey, fold and group, as flat-indexed cells."""
    grams_by_journey = defaultdict(lambda: np.zeros(_GRAM_SHAPE))
    for batch in batches:
        for (journey, fold, treated), trials in batch.groupby(
            ["journey", "fold", "treated"]
        ):
            values = np.column_stack(
                [np.stack(trials.terms.to_numpy()), trials.repeated]
            ).astype(float)
            grams_by_journey[journey][fold, int(treated)] += values.T @ values
    for journey, grams in grams_by_journey.items():
        cells = np.flatnonzero(grams)
        yield pd.DataFrame(
            {
                "journey": journey,
                "cell": cells,
                "total": grams.flat[cells].astype(np.int64),
            }
        )


def _fit_journey_models(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit one journey's outcome and effect coefficients. The input sums are integers, so the fit is deterministic."""
    sums = np.zeros(_GRAM_SHAPE)
    sums.flat[cells.cell.to_numpy()] = cells.total.to_numpy()
    grams, outcome_xty = sums[..., :-1, :-1], sums[..., :-1, -1]
    outcome_coefs = _solve_ridge(
        grams.sum(axis=(0, 1)), outcome_xty.sum(axis=(0, 1)), min(RIDGE_PENALTIES)
    )

    # Twice the outcome residual, negated for the control group, equals the uplift in expectation.
    residual_xty = outcome_xty - grams @ outcome_coefs
    effect_xty, grams = 2 * (residual_xty[:, 1] - residual_xty[:, 0]), grams.sum(axis=1)

    def compute_cv_error(penalty: float) -> float:
        error = 0
        for fold_gram, fold_xty in zip(grams, effect_xty):
            effect_coefs = _solve_ridge(
                grams.sum(axis=0) - fold_gram,
                effect_xty.sum(axis=0) - fold_xty,
                penalty,
            )
            error += (
                effect_coefs @ fold_gram @ effect_coefs - 2 * effect_coefs @ fold_xty
            )
        return error

    effect_coefs = _solve_ridge(
        grams.sum(axis=0),
        effect_xty.sum(axis=0),
        min(RIDGE_PENALTIES, key=compute_cv_error),
    )
    return pd.DataFrame(
        [
            {
                "journey": cells.journey.iloc[0],
                "outcome": outcome_coefs.round(6),
                "effect": effect_coefs.round(6),
            }
        ]
    )


def _solve_ridge(gram: np.ndarray, xty: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the ridge normal equations, with a penalty of 1 on the intercept and ``penalty`` on all other terms."""
    return np.linalg.solve(gram + np.diag([1] + [penalty] * (len(gram) - 1)), xty)
