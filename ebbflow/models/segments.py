"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count_distinct,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
)

from ebbflow.functions.calendar import date_literal, in_period
from ebbflow.functions.measures import sum_money
from ebbflow.operators.activity import CUSTOMER
from ebbflow.period import Period
from ebbflow.session import run_concurrently
from ebbflow.sources.folders import ScratchSpace

FEATURES = ("recency", "frequency", "spend")

# Customers are binned into grid cells 1/16 of a standard deviation wide.
CELLS_PER_STDDEV = 16

# K-means initialization depends on partitioning, so fix the partition count for reproducibility.
CELL_PARTITIONS = 4


def segment_customers(
    sales: DataFrame,
    period: Period,
    scratch: ScratchSpace,
    num_segments: int = 5,
    num_inits: int = 3,
) -> DataFrame:
    """Return the current window's customers with log-scaled features and a ``segment`` numbered by ascending spend.

    K-means is fitted on count-weighted grid cells, so iteration cost does not grow with the customer count.
    The best of ``num_inits`` runs is used to assign each customer to the centroid nearest their unbinned features.
    """
    customers = scratch.keep(
        sales.where(in_period(period.last_months(period.window_months)))
        .groupBy(CUSTOMER)
        .agg(
            log1p(datediff(date_literal(period.end), F.max("order_date"))).alias(
                "recency"
            ),
            log1p(count_distinct("order_date")).alias("frequency"),
            log1p(greatest(sum_money(), lit(0))).alias("spend"),
        )
    )
    stddevs = customers.select(
        *(F.round(stddev_pop(name), 6) for name in FEATURES)
    ).first()
    scales = [CELLS_PER_STDDEV / stddev if stddev else 0 for stddev in stddevs]
    scaled_features = [f"{name} * {scale}D" for name, scale in zip(FEATURES, scales)]
    cells = customers.groupBy(
        array(*(rint(expr(feature)) for feature in scaled_features)).alias("cell")
    ).count()
    distances = [
        expr(
            " + ".join(
                f"pow({feature} - {value:.4f}D, 2)"
                for feature, value in zip(scaled_features, centroid)
            )
        )
        for centroid in _fit_centroids(cells, num_segments, num_inits)
    ]
    nearest_index = array_position(array(*distances), array_min(array(*distances))) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(
    cells: DataFrame, num_segments: int, num_inits: int
) -> list[list[float]]:
    """Fit weighted k-means on the grid cells and return the lowest-cost run's centroids by ascending spend."""
    cells = cells.repartition(CELL_PARTITIONS, "cell").sortWithinPartitions("cell")
    cells = cells.select(array_to_vector("cell").alias("features"), "count").persist()
    try:
        if cells.count() <= num_segments:
            centroids = [row.features.toArray() for row in cells.collect()]
        else:
            estimators = [
                KMeans(
                    k=num_segments, seed=seed, weightCol="count", maxIter=50, tol=0.1
                )
                for seed in range(num_inits)
            ]
            models = run_concurrently(
                cells.sparkSession, lambda estimator: estimator.fit(cells), estimators
            )
            centroids = min(
                models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
            ).clusterCenters()
    finally:
        cells.unpersist()
    return sorted(
        (centroid.tolist() for centroid in centroids),
        key=lambda centroid: centroid[::-1],
    ) or [[0.0] * len(FEATURES)]
