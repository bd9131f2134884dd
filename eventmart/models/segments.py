"""Segment shoppers with k-means on their view, cart and purchase activity."""

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    log1p,
    stddev_pop,
    when,
)

from eventmart.functions.events import STAGE_COUNTS, stage_counts, sum_columns
from eventmart.sources.files import Location
from eventmart.sources.scratch import Scratch, materialize

FEATURES = (*STAGE_COUNTS, "active_days")
_MAX_STARTS = 10


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for log-transformed `FEATURES`, and centroids ordered least active first."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def point(self) -> Column:
        """Return a user's standardized features as an array column."""
        scaling_params = zip(FEATURES, self.means, self.scales)
        return array(
            *((log1p(name) - mean) * scale for name, mean, scale in scaling_params)
        )

    def assign(self, users: DataFrame) -> DataFrame:
        """Add the index of the nearest centroid as `segment`, including for unseen users."""
        distances_sql = ", ".join(
            " + ".join(
                f"pow(point[{dim}] - ({value!r}D), 2)"
                for dim, value in enumerate(centroid)
            )
            for centroid in self.centres
        )
        nearest_index = array_position("distances", array_min("distances")) - 1
        return (
            users.withColumn("point", self.point())
            .withColumn("distances", expr(f"array({distances_sql or '0D'})"))
            .select(*users.columns, nearest_index.cast("int").alias("segment"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        return cls(**Location(spark, path).read_json())


def build_user_features(detail: DataFrame) -> DataFrame:
    """Aggregate each user's `FEATURES` over all days."""
    user_days = detail.groupBy("user_id", "dt").agg(*stage_counts())
    return user_days.groupBy("user_id").agg(
        *sum_columns(*STAGE_COUNTS), count("*").alias("active_days")
    )


def fit(users: DataFrame, k: int = 5) -> Segmentation:
    """Fit `k` segments, or one per distinct feature vector if there are fewer than `k`.

    Many users have identical values for all four features, so clustering runs on deduplicated
    feature vectors weighted by user count.
    """
    log_features = [log1p(name) for name in FEATURES]
    scale_exprs = (
        when(F.min(x) < F.max(x), 1 / stddev_pop(x)).otherwise(0.0)
        for x in log_features
    )
    means, scales = users.agg(
        array(*map(avg, log_features)), array(*scale_exprs)
    ).first()
    scaler = Segmentation([mean or 0.0 for mean in means], scales, [])
    with Scratch(users.sparkSession, "segments") as scratch:
        distinct_points = (
            users.groupBy(*FEATURES).count().withColumn("features", scaler.point())
        )
        points, metrics = scratch.store_measured(distinct_points, points=count("*"))
        if metrics["points"] > k:
            return _fit_k_means(points, scaler, k)
        return replace(
            scaler, centres=sorted((row.features for row in points.collect()), key=sum)
        )


def _fit_k_means(points: DataFrame, scaler: Segmentation, k: int) -> Segmentation:
    """Fit k-means, retrying with a new seed if the initialization leads to an empty cluster."""
    training = points.select(array_to_vector("features").alias("features"), "count")
    for seed in range(_MAX_STARTS):
        model = KMeans(k=k, weightCol="count", seed=seed, maxIter=200, tol=1e-3).fit(
            training
        )
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()), key=sum
        )
        segmentation = replace(scaler, centres=centroids)
        if segmentation.assign(points).select("segment").distinct().count() == k:
            return segmentation
    raise RuntimeError(f"no start out of {_MAX_STARTS} gave {k} segments")


def shopper_segments(detail: DataFrame, model_path: str, k: int = 5) -> DataFrame:
    """Return each user's features and segment, saving the model as JSON at `model_path`."""
    users = materialize(build_user_features(detail))
    segmentation = fit(users, k)
    segmentation.save(detail.sparkSession, model_path)
    return segmentation.assign(users)
