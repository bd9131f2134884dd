"""Entry points that fit each model on the datasets in a directory.

Models and their holdout metrics are saved to `model_dir`, which defaults to scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventmart.models import (
    cart_conversion,
    forecast,
    propensity,
    recommendations,
    segments,
    vectors,
)
from eventmart.sources.datasets import detail_archive
from eventmart.sources.scratch import Scratch

# The last two weeks of the archive are held out.
CUTOFF = date(2019, 10, 18)
LAST_WEEK = date(2019, 10, 25)


def _model_path(spark: SparkSession, model_dir: str | None, name: str) -> str:
    return f"{model_dir or Scratch(spark, 'model').folder.path}/{name}"


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each user's purchase probability and actual outcome for two weeks from the cutoff."""
    path = _model_path(spark, model_dir, "purchase_propensity.json")
    return propensity.purchase_propensity(detail_archive(spark, data_dir), cutoff, path)


def cart_conversion_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the conversion probability and actual outcome of each cart on or after the cutoff."""
    path = _model_path(spark, model_dir, "cart_conversion.json")
    return cart_conversion.predict_cart_conversion(
        detail_archive(spark, data_dir), cutoff, path
    )


def shopper_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each user's activity features and assign the user to one of five segments."""
    path = _model_path(spark, model_dir, "segments.json")
    return segments.shopper_segments(detail_archive(spark, data_dir), path)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend ten products for each user seen before the cutoff."""
    path = _model_path(spark, model_dir, "tastes")
    return recommendations.product_recommendations(
        detail_archive(spark, data_dir), cutoff, path
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = LAST_WEEK,
    model_dir: str | None = None,
) -> DataFrame:
    """Return forecast and actual purchases by top-level category for the archive's last week."""
    path = _model_path(spark, model_dir, "forecast.json")
    return forecast.category_demand_forecast(
        detail_archive(spark, data_dir), first_day, path
    )


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding and the best substitute for each product."""
    return vectors.product_vectors(detail_archive(spark, data_dir))
