"""Logistic regression on named feature columns, with evaluation metrics."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
)

from eventmart.sources.files import Location

# Clip scores by this margin so that probabilities are never exactly 0 or 1.
_EPSILON = 1e-6
_SCORE_BINS = 1000


@dataclass(frozen=True)
class Classifier:
    """A fitted model that scores batch or streaming DataFrames with a plain column expression."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label_col: str
    ) -> "Classifier":
        """Fit a logistic regression that predicts the boolean column `label_col`."""
        weighted = df.select(
            array(*(col(name).cast("double") for name in features)).alias("features"),
            col(label_col).cast("double").alias("label"),
            lit(1.0).alias("weight"),
        )
        # Add a half-weight example per class so the fit is defined even if a class is missing.
        prior = df.sparkSession.range(2, numPartitions=1).select(
            array_repeat(lit(0.0), len(features)), col("id").cast("double"), lit(0.5)
        )
        training = weighted.union(prior).withColumn(
            "features", array_to_vector("features")
        )
        model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-5).fit(
            training
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add the predicted probability as `score`, strictly between 0 and 1."""
        terms = (
            col(name).cast("double") * weight
            for name, weight in self.coefficients.items()
        )
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        score = least(greatest(probability, lit(_EPSILON)), lit(1 - _EPSILON))
        return df.withColumn("score", score)

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        return cls(**Location(spark, path).read_json())


@dataclass(frozen=True)
class ClassificationMetrics:
    """Binary classification metrics. A metric is None if it is undefined for the data."""

    rows: int
    positives: int
    mean_score: float | None
    log_loss: float | None
    area_under_roc: float | None


def evaluate_scores(scored: DataFrame, label_col: str) -> ClassificationMetrics:
    """Evaluate `score` against `label_col` in one pass, using 1,000 score bins for ROC AUC."""
    score = col("score")
    bins = sorted(
        scored.groupBy(floor(score * _SCORE_BINS))
        .agg(
            count_if(label_col).alias("hits"),
            count_if(~col(label_col)).alias("misses"),
            F.sum(score).alias("score"),
            F.sum(-log(when(col(label_col), score).otherwise(1 - score))).alias("loss"),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for row in bins:
        concordant_pairs += row.hits * (negatives + row.misses / 2)
        positives = positives + row.hits
        negatives = negatives + row.misses
    row_count = positives + negatives
    return ClassificationMetrics(
        row_count,
        positives,
        mean_score=sum(row.score for row in bins) / row_count if row_count else None,
        log_loss=sum(row.loss for row in bins) / row_count if row_count else None,
        area_under_roc=(
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    )
