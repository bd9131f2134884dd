"""Retention reports: cohorts, rolling active users, growth accounting, streaks and running totals.

Every report first aggregates events to one row per user and day, or week. This bounds each user's
window partition by the number of days or weeks in the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from eventmart.functions.events import is_purchase, stage_counts
from eventmart.functions.money import from_cents, purchase_cents
from eventmart.functions.rates import rounded_ratio
from eventmart.functions.times import date_of, week_of


def _drop_null_timestamps(detail: DataFrame) -> DataFrame:
    return detail.filter(col("event_ts").isNotNull())


def _get_active_days(detail: DataFrame) -> DataFrame:
    return (
        _drop_null_timestamps(detail)
        .select("user_id", date_of().alias("event_date"))
        .distinct()
    )


def _user_window(order_col: str):
    return Window.partitionBy("user_id").orderBy(order_col)


def user_running_totals(detail: DataFrame) -> DataFrame:
    """Return each user's cumulative event counts and spend as of each active day."""
    user_window = _user_window("event_date")
    cumulative_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    previous_date = lag("event_date").over(user_window)
    return (
        _drop_null_timestamps(detail)
        .groupBy("user_id", date_of().alias("event_date"))
        .agg(*stage_counts(), purchase_cents().alias("cents"))
        .select(
            "user_id",
            "event_date",
            row_number().over(user_window).alias("active_day_no"),
            datediff("event_date", previous_date).alias("days_since_previous"),
            F.sum("view_cnt").over(cumulative_window).alias("total_views"),
            F.sum("cart_cnt").over(cumulative_window).alias("total_carts"),
            F.sum("purchase_cnt").over(cumulative_window).alias("total_purchases"),
            from_cents(F.sum("cents").over(cumulative_window)).alias("total_amt"),
        )
    )


def cohort_retention(detail: DataFrame) -> DataFrame:
    """Return weekly active users, buyers and retention rate, with cohorts by first active week."""
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        _drop_null_timestamps(detail)
        .groupBy("user_id", week_of().alias("week"))
        .agg(bool_or(is_purchase()).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset.alias("week_no"))
        .agg(count("*").alias("active_users"), count_if("bought").alias("buying_users"))
        # The whole cohort is active in its first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .select(
            "cohort_week", "week_no", "cohort_users", "active_users", "buying_users"
        )
        .withColumn("retention_rate", rounded_ratio("active_users", "cohort_users"))
    )


def rolling_active_users(
    detail: DataFrame, spans: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Return exact active user counts per day and over trailing `spans` of days, with stickiness.

    Each active day is exploded over the dates before the user's next one, up to the longest span.
    A user therefore appears at most once per date, so sums can replace distinct counts.
    """
    max_span = max(spans)
    days_until_next = datediff(
        lead("event_date").over(_user_window("event_date")), "event_date"
    )
    age = col("age")
    active_user_aggs = (
        F.sum(when(age < n, col("count"))).alias(f"users_{n}d") for n in (1, *spans)
    )
    return (
        _get_active_days(detail)
        .withColumn("covers", least(days_until_next, lit(max_span)))
        .groupBy("event_date", "covers")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("covers") - 1)))
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(*active_user_aggs)
        .filter(col("users_1d") > 0)
        .withColumn("stickiness", rounded_ratio("users_1d", f"users_{max_span}d"))
    )


def weekly_user_growth(detail: DataFrame) -> DataFrame:
    """Count each week's active users (new, retained or returning) and lapsed users."""
    user_window = _user_window("week")
    days_since_previous = datediff("week", lag("week").over(user_window))
    days_until_next = datediff(lead("week").over(user_window), "week")
    active_state = when(days_since_previous.isNull(), "new").when(
        days_since_previous == 7, "retained"
    )

    def build_state(week_start: Column, name: Column) -> Column:
        return struct(week_start.alias("week_start"), name.alias("state"))

    def count_users(*states: str) -> Column:
        return count_if(col("state").isin(*states))

    state_entries = array(
        build_state(col("week"), active_state.otherwise("returning")),
        build_state(
            date_add("week", 7), when(~days_until_next.eqNullSafe(7), "lapsed")
        ),
    )
    active_state_names = ("new", "retained", "returning")
    return (
        _drop_null_timestamps(detail)
        .select("user_id", week_of().alias("week"))
        .distinct()
        .select(state_entries.alias("states"))
        .select(inline("states"))
        .groupBy("week_start")
        .agg(
            count_users(*active_state_names).alias("active_users"),
            *(
                count_users(name).alias(f"{name}_users")
                for name in (*active_state_names, "lapsed")
            ),
        )
        .filter(col("active_users") > 0)
    )


def activity_streaks(detail: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive active days. Ties for longest use the earliest."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_key = date_sub("event_date", row_number().over(_user_window("event_date")))
    sort_key = struct(-col("days"), "start")
    return (
        _get_active_days(detail)
        .withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(count("*").cast("int").alias("days"), F.min("event_date").alias("start"))
        .groupBy("user_id")
        .agg(
            F.sum("days").cast("int").alias("active_days"),
            count("*").cast("int").alias("streak_cnt"),
            F.max("days").alias("longest_days"),
            min_by("start", sort_key).alias("longest_start"),
        )
    )
