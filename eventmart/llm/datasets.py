"""Readers for the built-in queries' text datasets, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _read(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `quality` and `toxic` labels (0 or 1) for a subset of documents, keyed by `doc_id`."""
    return _read(spark, data_dir, "labels")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training data."""
    return _read(spark, data_dir, "benchmark")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: `page_id`, `url` and `html`."""
    return _read(spark, data_dir, "pages")
