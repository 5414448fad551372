"""K-means buyer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.functions.columns import days_between, clamped_log1p, zero_if_null
from shopgauge.operators.customers import buyer_histories
from shopgauge.session import (
    cached,
    checkpoint_dataframe,
    run_concurrently,
    create_small_dataframe,
)
from shopgauge.sources.stored import load, store

RFM_FEATURES = ("recency_days", "order_count", "total_spend")
# Grid cell size in standard deviations. Buyers in a cell become one weighted point for training.
GRID_STEP = 0.05


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the log ``RFM_FEATURES``, and cluster centres in the scaled space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centre. Works for buyers not seen in training."""
        features = _standardised_features(self.means, self.scales)
        scaled = buyers.withColumns(
            {f"_axis_{axis}": value for axis, value in enumerate(features)}
        )
        distances = F.array(
            *(
                sum(
                    (F.col(f"_axis_{axis}") - value) ** 2
                    for axis, value in enumerate(centre)
                )
                for centre in self.centres
            )
        )
        cluster_id = F.array_position(distances, F.array_min(distances)) - 1
        return scaled.select(*buyers.columns, cluster_id.alias("cluster_id"))

    def save(self, spark: SparkSession, path: str) -> None:
        store(
            create_small_dataframe(
                spark, **{name: [value] for name, value in asdict(self).items()}
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        return cls(**load(spark, path).first().asDict())


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute ``RFM_FEATURES`` per known buyer, with recency as of the latest purchase overall."""
    buyers = buyer_histories(orders)
    max_order_date = buyers.agg(F.max("last_order_date")).scalar()
    recency = days_between("last_order_date", max_order_date)
    return buyers.withColumn("recency_days", recency).select("user_id", *RFM_FEATURES)


def fit_segmentation(buyers: DataFrame, k: int = 5, num_runs: int = 4) -> Segmentation:
    """Fit k-means several times and keep the best, as one run may reach a poor local optimum.

    Buyers are first aggregated into a fine grid, whose size barely grows with the buyer count.
    """
    log_features = [clamped_log1p(name) for name in RFM_FEATURES]
    stddevs = (
        F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in log_features
    )
    means, scales = buyers.agg(
        F.array(*(zero_if_null(F.avg(col)) for col in log_features)),
        F.array(*(zero_if_null(1 / stddev) for stddev in stddevs)),
    ).first()

    features = _standardised_features(means, scales)
    grid = buyers.groupBy(*(F.floor(value / GRID_STEP) for value in features)).agg(
        F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("buyers")
    )
    points = checkpoint_dataframe(
        grid.select(array_to_vector("mean").alias("features"), "buyers")
    )
    with cached(points):
        return Segmentation(
            means, scales, sorted(_fit_best_centres(points, k, num_runs))
        )


def _fit_best_centres(points: DataFrame, k: int, num_runs: int) -> list[list[float]]:
    first_rows = points.take(k + 1)
    if len(first_rows) <= k:
        return [row.features.tolist() for row in first_rows] or [
            [0.0] * len(RFM_FEATURES)
        ]
    k_means = KMeans(k=k, weightCol="buyers", tol=0.005, maxIter=100)
    runs = (
        partial(k_means.fit, points, {k_means.seed: seed}) for seed in range(num_runs)
    )
    models = run_concurrently(points.sparkSession, *runs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _standardised_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (clamped_log1p(name) - mean) * scale
        for name, mean, scale in zip(RFM_FEATURES, means, scales)
    ]
