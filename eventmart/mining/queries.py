"""Entry points that run the mining jobs on the datasets in a directory."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.mining import attribution, baskets, identities
from eventmart.sources.datasets import detail_archive


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs purchased in the same session, with confidence and lift."""
    return baskets.co_purchase_pairs(detail_archive(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of purchased products."""
    return baskets.frequent_baskets(detail_archive(spark, data_dir))


def category_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to categories by removal effect."""
    return attribution.category_attribution(detail_archive(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into identities by shared session ids."""
    return identities.linked_accounts(detail_archive(spark, data_dir))
