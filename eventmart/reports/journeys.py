"""User-product journey reports: cart abandonment, attribution and time to purchase."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    last,
    lit,
    struct,
    when,
)

from eventmart.functions.events import is_cart, is_purchase, is_view
from eventmart.functions.times import DAY, WEEK, date_of, epoch_seconds, seconds_between
from eventmart.operators.joins import join_on
from eventmart.operators.ordered import ladder
from eventmart.sources.scratch import materialize

USER_PRODUCT_KEYS = ("user_id", "product_id")


def _drop_null_time_or_product(detail: DataFrame) -> DataFrame:
    return detail.dropna(subset=["event_ts", "product_id"])


def abandoned_carts(detail: DataFrame, wait_seconds: int = DAY) -> DataFrame:
    """Return products that a user added to the cart and has not purchased since, for reminders.

    The last cart event must be at least `wait_seconds` older than the latest event in the data.
    """
    events = _drop_null_time_or_product(detail)
    event_ts = col("event_ts")
    last_cart_ts = col("last_cart_ts")
    open_carts = (
        events.filter(is_cart() | is_purchase())
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.max(when(is_cart(), event_ts)).alias("last_cart_ts"),
            F.max(when(is_purchase(), event_ts)).alias("last_purchase_ts"),
        )
        .filter(
            col("last_purchase_ts").isNull() | (col("last_purchase_ts") < last_cart_ts)
        )
        .withColumn("now", events.agg(F.max("event_ts")).scalar())
        .filter(seconds_between("last_cart_ts", "now") >= wait_seconds)
        .select(*USER_PRODUCT_KEYS, "last_cart_ts")
    )
    return (
        join_on(events.filter(is_view() | is_cart()), open_carts, USER_PRODUCT_KEYS)
        .groupBy(*USER_PRODUCT_KEYS, "last_cart_ts")
        .agg(
            F.max(when(is_cart() & (event_ts == last_cart_ts), col("price"))).alias(
                "cart_price"
            ),
            count_if(is_view() & (event_ts > last_cart_ts)).alias("later_views"),
        )
    )


def _build_view_timeline(events: DataFrame, lookback_seconds: int) -> DataFrame:
    """Build a timeline of view count deltas (`change`) by epoch second (`at`).

    Purchase rows have a null `change`. The timeline is bucketed into periods of `lookback_seconds`.
    Each view is emitted in its own `period` and in the next, where it expires, so periods can be
    processed independently.
    """
    purchases = (
        events.filter(is_purchase()).select(*USER_PRODUCT_KEYS, "event_ts").distinct()
    )
    second = col("second")
    period = floor(second / lookback_seconds)

    def build_entry(
        entry_period: Column, entry_second: Column, delta: Column
    ) -> Column:
        return struct(
            entry_period.alias("period"),
            entry_second.alias("at"),
            delta.alias("change"),
        )

    view_count = col("views")
    view_entries = array(
        build_entry(period, second, view_count),
        build_entry(period + 1, second, view_count),
        build_entry(period + 1, second + lookback_seconds + 1, -view_count),
    )
    view_deltas = (
        join_on(
            events.filter(is_view()),
            purchases.select(*USER_PRODUCT_KEYS).distinct(),
            USER_PRODUCT_KEYS,
            "semi",
        )
        .groupBy(*USER_PRODUCT_KEYS, "event_ts")
        .agg(count("*").alias("views"), F.max("price").alias("price"))
        .withColumn("second", epoch_seconds())
        .select(*USER_PRODUCT_KEYS, "event_ts", "price", inline(view_entries))
    )
    purchase_markers = purchases.withColumn("second", epoch_seconds()).select(
        *USER_PRODUCT_KEYS, "event_ts", period.alias("period"), second.alias("at")
    )
    return view_deltas.unionByName(purchase_markers, allowMissingColumns=True)


def purchase_last_view(detail: DataFrame, lookback_seconds: int = WEEK) -> DataFrame:
    """Attribute each purchase to the user's latest view of the product within the lookback.

    To avoid a range join, views and purchases are unioned into one timeline. A view increments a
    running count when it occurs and decrements it when it expires, and each purchase takes the
    count as of its timestamp. Window partition size is bounded by the seconds in one lookback.
    """
    is_purchase_marker = col("change").isNull()
    cumulative_window = (
        Window.partitionBy(*USER_PRODUCT_KEYS, "period")
        .orderBy("at", is_purchase_marker)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    view_struct = when(col("change") > 0, struct("event_ts", "price"))
    attributed = (
        _build_view_timeline(_drop_null_time_or_product(detail), lookback_seconds)
        .withColumns(
            {
                "view_cnt": F.sum("change").over(cumulative_window),
                "latest": last(view_struct, ignorenulls=True).over(cumulative_window),
            }
        )
        .filter(is_purchase_marker & (col("view_cnt") > 0))
        .select(
            *USER_PRODUCT_KEYS,
            "event_ts",
            "view_cnt",
            col("latest.event_ts").alias("last_view_ts"),
            col("latest.price").alias("viewed_price"),
        )
    )
    return join_on(
        detail.filter(is_purchase()),
        attributed,
        [*USER_PRODUCT_KEYS, "event_ts"],
        "left",
    ).select(
        *USER_PRODUCT_KEYS,
        col("event_ts").alias("purchase_ts"),
        "price",
        coalesce("view_cnt", lit(0)).alias("view_cnt"),
        "last_view_ts",
        seconds_between("last_view_ts", "event_ts").alias("seconds_since_view"),
        "viewed_price",
    )


def time_to_purchase(
    detail: DataFrame, percentiles: tuple[int, ...] = (50, 90)
) -> DataFrame:
    """Summarize seconds from a user's first view of a product to first purchase, by purchase date.

    Percentiles are exact and not interpolated. They are computed from cumulative counts of the
    distinct delays, which avoids collecting a day's delays in a single task.
    """
    event_ts = col("event_ts")
    delay_counts = materialize(
        _drop_null_time_or_product(detail)
        .filter(is_view() | is_purchase())
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.min(when(is_view(), event_ts)).alias("view_ts"),
            F.min(when(is_purchase(), event_ts)).alias("purchase_ts"),
        )
        .filter(col("view_ts") <= col("purchase_ts"))
        .groupBy(
            date_of("purchase_ts").alias("purchase_date"),
            seconds_between("view_ts", "purchase_ts").alias("delay"),
        )
        .count()
    )
    delay = col("delay")
    conversions = col("conversions")
    daily_stats = delay_counts.groupBy("purchase_date").agg(
        F.sum("count").alias("conversions"),
        (F.sum(delay * col("count")) / F.sum("count")).alias("mean_seconds"),
    )
    cumulative_count = conversions - col("weight_above")
    percentile_aggs = (
        F.min(when(cumulative_count * 100 >= conversions * p, delay)).alias(
            f"p{p}_seconds"
        )
        for p in percentiles
    )
    return (
        join_on(
            ladder(delay_counts, "delay", col("count"), ["purchase_date"]),
            daily_stats,
            ["purchase_date"],
        )
        .groupBy(*daily_stats.columns)
        .agg(*percentile_aggs, F.max(delay).alias("max_seconds"))
    )
