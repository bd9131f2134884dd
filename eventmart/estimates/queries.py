"""Entry points that run the approximate queries on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.estimates import audiences, products, similarity
from eventmart.plans.warehouse import create_scratch_warehouse
from eventmart.sources.datasets import detail_archive


def approx_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel with approximate user counts."""
    return audiences.approx_daily_funnel(detail_archive(spark, data_dir))


def approx_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a visitor sketch per day and category, and roll them up into weeks and months."""
    warehouse = create_scratch_warehouse(spark)
    sketch_table = warehouse.add_table(
        "dws", "dws_visitor_sketches", audiences.VISITOR_SKETCHES
    )
    sketch_table.overwrite(
        audiences.daily_visitor_sketches(detail_archive(spark, data_dir))
    )
    return audiences.visitor_rollup(sketch_table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of top-level categories."""
    return audiences.audience_overlap(detail_archive(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for views, carts and purchases in each top-level category."""
    return products.price_quantiles(detail_archive(spark, data_dir))


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a large share of all views."""
    return products.hot_products(detail_archive(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products with similar audiences."""
    return similarity.similar_products(detail_archive(spark, data_dir))
