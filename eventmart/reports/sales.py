"""Sales reports by day, brand, category and product, plus product price history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    lag,
    lead,
    lit,
    rank,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from eventmart.functions.events import (
    STAGE_COUNTS,
    is_purchase,
    stage_counts,
    sum_columns,
)
from eventmart.functions.labels import or_unknown, normalize_label
from eventmart.functions.money import from_cents, purchase_cents
from eventmart.functions.times import date_of
from eventmart.operators.joins import join_on
from eventmart.operators.ordered import fold_around, highest, ladder, lowest, total
from eventmart.operators.skew import hot_keys
from eventmart.sources.scratch import materialize


def brand_category_sales(detail: DataFrame) -> DataFrame:
    """Aggregate traffic, sales and raw brand spelling counts by normalized brand and category."""
    category_levels = [
        or_unknown(col(level)) for level in ("category_l1", "category_l2")
    ]
    return (
        # Pre-aggregate on the raw values so normalization runs per group instead of per event.
        detail.groupBy("brand", "category_l1", "category_l2")
        .agg(*stage_counts(), purchase_cents().alias("cents"))
        .groupBy(
            normalize_label("brand").alias("brand_label"),
            concat(category_levels[0], lit(" > "), category_levels[1]).alias(
                "category_label"
            ),
        )
        .agg(
            *sum_columns(*STAGE_COUNTS),
            from_cents(F.sum("cents")).alias("purchase_amt"),
            count_distinct("brand").alias("spellings"),
        )
    )


def daily_sales_trend(detail: DataFrame) -> DataFrame:
    """Return daily revenue, buyers and orders, with 7-day revenue and the week-over-week ratio.

    Purchases from one checkout share a timestamp, so an order is a distinct (user, timestamp) pair.
    """
    daily_sales = (
        detail.filter(is_purchase() & col("event_ts").isNotNull())
        .groupBy("user_id", "event_ts")
        .agg(purchase_cents().alias("cents"))
        .groupBy(date_of().alias("day"))
        .agg(
            *sum_columns("cents"),
            count_distinct("user_id").alias("buyers"),
            count("*").alias("orders"),
        )
    )
    age = col("age")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)))

    # Explode each day onto its own date and the next seven for the rolling and lagged metrics.
    return (
        daily_sales.withColumn("age", explode(sequence(lit(0), lit(7))))
        .groupBy(date_add("day", age).alias("sale_date"))
        .agg(
            from_cents(sum_if("cents", age == 0)).alias("revenue"),
            sum_if("buyers", age == 0).alias("buyer_cnt"),
            sum_if("orders", age == 0).alias("order_cnt"),
            from_cents(sum_if("cents", age < 7)).alias("revenue_7d"),
            from_cents(sum_if("cents", age == 7)).alias("week_before"),
        )
        .filter(col("order_cnt").isNotNull())
        .select(
            "sale_date",
            "revenue",
            "buyer_cnt",
            "order_cnt",
            (col("revenue") / col("order_cnt")).alias("mean_order_value"),
            "revenue_7d",
            try_divide("revenue", "week_before").alias("week_ratio"),
        )
    )


def top_products_per_category(detail: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue in each top-level category, including ties.

    Filtering on the rank lets Spark keep only each task's top-k rows before the window shuffle.
    """
    revenue_window = Window.partitionBy("category_l1").orderBy(desc("revenue"))
    return (
        detail.filter(is_purchase() & col("product_id").isNotNull())
        .groupBy("category_l1", "product_id")
        .agg(
            from_cents(purchase_cents()).alias("revenue"),
            count("*").alias("purchase_cnt"),
            count_distinct("user_id").alias("buyer_cnt"),
        )
        .withColumn("revenue_rank", rank().over(revenue_window))
        .filter(col("revenue_rank") <= k)
    )


def product_abc_classes(
    detail: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each product as A, B or C by the cumulative share of higher-revenue products."""
    product_revenue = materialize(
        detail.filter(col("product_id").isNotNull())
        .withColumn("price", when(col("price") > 0, col("price")))
        .groupBy("product_id")
        .agg(purchase_cents().alias("cents"))
    )
    cents_above = col("weight_above").cast("decimal(34,0)")
    total_cents = product_revenue.agg(F.sum("cents").cast("decimal(34,0)")).scalar()
    abc_classes = ladder(product_revenue, "cents", col("cents")).select(
        "cents",
        from_cents("weight_above").alias("revenue_above"),
        when(cents_above * 100 < total_cents * a_percent, "A")
        .when(cents_above * 100 < total_cents * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
    return join_on(product_revenue, abc_classes, ["cents"]).select(
        "product_id", from_cents("cents").alias("revenue"), "revenue_above", "abc_class"
    )


def _build_price_versions(prices: DataFrame) -> DataFrame:
    product_window = Window.partitionBy("product_id").orderBy(
        "valid_from", desc("price")
    )
    # Deduplicate by timestamp, keeping the highest price, then drop consecutive duplicate prices.
    for col_name in ("valid_from", "price"):
        is_duplicate = col(col_name).eqNullSafe(lag(col_name).over(product_window))
        prices = prices.withColumn("is_repeat", is_duplicate).filter("NOT is_repeat")
    return prices.select(
        "product_id",
        row_number().over(product_window).alias("version_no"),
        "price",
        "valid_from",
        lead("valid_from").over(product_window).alias("valid_to"),
    )


def _build_price_versions_by_day(prices: DataFrame) -> DataFrame:
    """Build price versions for hot products, using daily windows of at most one row per second."""
    daily_window_args = (["product_id"], date_of("valid_from"), ["valid_from"])
    deduped_prices = prices.groupBy("product_id", "valid_from").agg(
        F.max("price").alias("price")
    )
    previous_price_agg = {"previous": highest(struct("valid_from", "price"))}
    is_duplicate = col("price").eqNullSafe(col("previous.price"))
    changes = (
        fold_around(deduped_prices, *daily_window_args, before=previous_price_agg)
        .filter(~is_duplicate)
        .drop("previous")
    )
    preceding_count_agg = {"earlier": total(lit(1))}
    valid_to_agg = {"valid_to": lowest("valid_from")}
    versions = fold_around(
        changes, *daily_window_args, before=preceding_count_agg, after=valid_to_agg
    )
    version_no = (col("earlier") + 1).cast("int").alias("version_no")
    return versions.select("product_id", version_no, "price", "valid_from", "valid_to")


def product_price_history(detail: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with each version valid until the next one starts.

    If events in the same second have conflicting prices, the highest is used.
    """
    prices = detail.select("product_id", col("event_ts").alias("valid_from"), "price")
    prices = prices.dropna().filter(col("price") > 0)
    is_hot_key = hot_keys(prices, "product_id")
    return _build_price_versions(prices.filter(~is_hot_key)).union(
        _build_price_versions_by_day(prices.filter(is_hot_key))
    )
