"""Save holdout evaluation metrics alongside the model."""

import logging
from datetime import date

from pyspark.sql import SparkSession

from eventmart.sources.files import Location

log = logging.getLogger(__name__)


def metrics_file(spark: SparkSession, model_path: str) -> Location:
    return Location(
        spark, model_path.rstrip("/").removesuffix(".json") + ".measures.json"
    )


def save_metrics(
    spark: SparkSession, model_path: str, held_out_from: date, **metrics
) -> None:
    log.info("%s from %s on: %s", model_path, held_out_from, metrics)
    metrics_file(spark, model_path).write_json(
        {"held_out_from": str(held_out_from), **metrics}
    )
