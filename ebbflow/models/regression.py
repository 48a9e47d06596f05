"""Generalised linear models, fitted by MLlib and applied as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

# Floating-point sums vary slightly with row order. Round coefficients to this many decimal places
# so that predictions do not depend on how the training data was partitioned.
_DECIMALS = 5

_INVERSE_LINKS = {"binomial": "1 / (1 + exp(-({})))", "poisson": "exp({})"}


def fit(
    examples: DataFrame,
    label: str,
    features: Sequence[str],
    family: str,
    reg_param: float = 1e-4,
) -> Column:
    """Fit a GLM of ``label`` on ``features``, all SQL expressions, and return the prediction as a column.

    ``family`` is ``'binomial'`` for probabilities or ``'poisson'`` for non-negative amounts. Falls back
    to the mean label if there are too few examples, the label is constant or all features are constant.
    """
    feature_exprs = {f"x{i}": feature for i, feature in enumerate(features)}
    training_data = examples.selectExpr(
        *(
            f"double({sql}) AS {name}"
            for name, sql in {"label": label, **feature_exprs}.items()
        )
    )
    variation_checks = [
        f"min({name}) < max({name}) AS {name}" for name in training_data.columns
    ]
    summary = training_data.selectExpr(
        "count(*) AS examples", "avg(label) AS mean", *variation_checks
    ).first()
    non_constant_cols = [name for name in feature_exprs if summary[name]]
    if not (
        summary.label
        and non_constant_cols
        and summary.examples > len(non_constant_cols)
    ):
        return lit(round(summary.mean or 0.0, _DECIMALS))

    vectors = (
        VectorAssembler(inputCols=non_constant_cols, outputCol="features")
        .transform(training_data)
        .select("label", "features")
    )
    try:
        model = GeneralizedLinearRegression(
            family=family, regParam=reg_param, tol=1e-4
        ).fit(vectors.persist())
    finally:
        vectors.unpersist()
    terms = [
        f"{weight:.{_DECIMALS}f}D * double({feature_exprs[name]})"
        for name, weight in zip(non_constant_cols, model.coefficients)
    ]
    return expr(
        _INVERSE_LINKS[family].format(
            " + ".join([f"{model.intercept:.{_DECIMALS}f}D", *terms])
        )
    )
