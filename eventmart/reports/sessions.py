"""Session reports: metrics by source session ID, inactivity sessionization and event sequencing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    length,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from eventmart.functions.events import (
    SESSION_KEY,
    STAGES,
    has_session,
    session_type,
    stage_counts,
    stage_index,
)
from eventmart.functions.money import purchase_amt
from eventmart.functions.rates import rounded_ratio
from eventmart.functions.times import (
    HOUR,
    MINUTE,
    date_of,
    epoch_seconds,
    seconds_between,
    time_slot,
)
from eventmart.operators.joins import join_on
from eventmart.operators.ordered import expand_copies, fold_around, total
from eventmart.operators.skew import hot_keys
from eventmart.sources.scratch import materialize

_EVENT_ORDER = ("event_ts", "stage", "product_id", "user_session")


def session_paths(detail: DataFrame) -> DataFrame:
    """Return each session's event counts and type, sorted by descending purchases, then carts."""
    return (
        detail.groupBy(*SESSION_KEY)
        .agg(count("*").alias("event_cnt"), *stage_counts())
        .withColumn("session_type", session_type())
        # Most sessions tie on both counts, so add the session key to avoid skewed sort partitions.
        .orderBy(desc("purchase_cnt"), desc("cart_cnt"), *SESSION_KEY)
    )


def daily_session_quality(detail: DataFrame) -> DataFrame:
    """Return session depth, duration and bounce, conversion and abandonment rates by start date."""
    has_cart = col("cart_cnt") > 0
    has_purchase = col("purchase_cnt") > 0
    return (
        detail.filter(has_session() & col("event_ts").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("event_cnt"),
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            *stage_counts(),
        )
        .groupBy(date_of("start_ts").alias("start_date"))
        .agg(
            count("*").alias("session_cnt"),
            avg("event_cnt").alias("mean_events"),
            avg(seconds_between("start_ts", "end_ts")).alias("mean_seconds"),
            count_if(col("event_cnt") == 1).alias("bounced"),
            count_if(has_purchase).alias("converted"),
            count_if(has_cart).alias("carted"),
            count_if(has_cart & ~has_purchase).alias("abandoned"),
        )
        .select(
            "start_date",
            "session_cnt",
            "mean_events",
            "mean_seconds",
            rounded_ratio("bounced", "session_cnt").alias("bounce_rate"),
            rounded_ratio("converted", "session_cnt").alias("conversion_rate"),
            rounded_ratio("abandoned", "carted").alias("abandon_rate"),
        )
    )


def _collapse_consecutive_duplicates(path_segments: Column) -> Column:
    """Concatenate an array of strings and collapse consecutive duplicate characters."""
    return regexp_replace(array_join(path_segments, ""), r"(.)(?=\1)", "").alias(
        "letters"
    )


def _encode_stage_paths(events: DataFrame, *keys: str) -> DataFrame:
    """Encode each group's stage sequence as a string with one digit per stage.

    Only stage transitions are collected, so each array is no longer than the resulting path.
    """
    stage = pmod("moment", len(STAGES))
    previous_stage = lag(stage, default=-1).over(
        Window.partitionBy(*keys).orderBy("moment")
    )
    transitions = events.withColumn("changed", stage != previous_stage).filter(
        "changed"
    )
    sorted_transitions = sort_array(collect_list("moment"))
    digits = transform(
        sorted_transitions, lambda sort_key: pmod(sort_key, len(STAGES)).cast("string")
    )
    return transitions.groupBy(*keys).agg(array_join(digits, "").alias("letters"))


def session_path_patterns(detail: DataFrame) -> DataFrame:
    """Count sessions by their sequence of funnel stages, such as `view>cart>view>purchase`.

    To limit skew, hot users' paths are encoded per day, from at most one row per stage and second.
    Consecutive duplicates are collapsed within each day before the daily paths are concatenated.
    """
    sort_key = (epoch_seconds() * len(STAGES) + stage_index()).alias("moment")
    events = detail.filter(has_session()).dropna(subset="event_ts")
    is_hot_key = hot_keys(detail, "user_id")
    regular_events = events.filter(~is_hot_key).select(*SESSION_KEY, sort_key)
    hot_events = (
        events.filter(is_hot_key)
        .select(*SESSION_KEY, sort_key, date_of().alias("day"))
        .distinct()
    )
    daily_paths = sort_array(collect_list(struct("day", "letters")))
    patterns = (
        _encode_stage_paths(hot_events, *SESSION_KEY, "day")
        .groupBy(*SESSION_KEY)
        .agg(_collapse_consecutive_duplicates(daily_paths["letters"]))
        .union(_encode_stage_paths(regular_events, *SESSION_KEY))
        .groupBy("letters")
        .agg(
            count("*").alias("session_cnt"), count_distinct("user_id").alias("user_cnt")
        )
        .transform(materialize)
    )
    stage_names = transform(
        split("letters", ""), lambda digit: lit(list(STAGES))[digit.cast("int")]
    )
    return patterns.select(
        array_join(stage_names, ">").alias("path"),
        length("letters").alias("step_cnt"),
        "session_cnt",
        "user_cnt",
        (col("session_cnt") / patterns.agg(F.sum("session_cnt")).scalar()).alias(
            "session_share"
        ),
    )


def _with_visit_no(
    intervals: DataFrame, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Assign visit numbers to each user's time intervals, which must not overlap."""
    user_window = Window.partitionBy("user_id").orderBy(start_col)
    new_visit_flag = when(
        seconds_between("previous_end", start_col) <= gap_seconds, 0
    ).otherwise(1)
    intervals = intervals.withColumn("previous_end", lag(end_col).over(user_window))
    return intervals.withColumn(
        "visit_no", F.sum(new_visit_flag).over(user_window).cast("int")
    )


def _aggregate_visits(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "visit_no").agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        count("*").alias("event_cnt"),
        count_distinct(when(has_session(), col("user_session"))).alias("session_cnt"),
        purchase_amt(),
    )


def inactivity_visits(detail: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each user's events, starting a new visit when inactivity exceeds `gap_seconds`.

    Events in one time slot of `gap_seconds` always belong to the same visit. To limit skew, hot
    users' visit numbers are therefore computed per slot (at most 48 a day with the default gap)
    and joined back to the events.
    """
    events = detail.dropna(subset="event_ts")
    is_hot_key = hot_keys(detail, "user_id")
    regular_events = _with_visit_no(
        events.filter(~is_hot_key), "event_ts", "event_ts", gap_seconds
    )

    slot_keys = ["user_id", "slot"]
    hot_events = events.filter(is_hot_key).withColumn("slot", time_slot(gap_seconds))
    slot_bounds = hot_events.groupBy(*slot_keys).agg(
        F.min("event_ts").alias("from"), F.max("event_ts").alias("to")
    )
    hot_events = join_on(
        hot_events, _with_visit_no(slot_bounds, "from", "to", gap_seconds), slot_keys
    )
    return _aggregate_visits(regular_events).union(_aggregate_visits(hot_events))


def _number_events_by_hour(events: DataFrame) -> DataFrame:
    """Number a hot user's events within each hour, offset by the event count of earlier hours.

    Duplicate rows are collapsed into one row with a count, then expanded again at the end.
    """
    # Events with a null timestamp sort first, and are bucketed by stage and product instead.
    has_null_ts = col("event_ts").isNull()
    bucket = struct(
        time_slot(HOUR).alias("slot"),
        when(has_null_ts, col("stage")).alias("stage"),
        when(has_null_ts, col("product_id")).alias("product"),
    )
    distinct_events = events.groupBy(*events.columns).agg(count("*").alias("copies"))
    preceding_count_agg = {"earlier": total("copies")}
    with_offsets = fold_around(
        distinct_events, ["user_id"], bucket, _EVENT_ORDER, before=preceding_count_agg
    )
    expanded = expand_copies(with_offsets, "copies", "copy_no")
    return expanded.select(*events.columns, col("earlier") + col("copy_no"))


def user_event_sequence(detail: DataFrame) -> DataFrame:
    """Number each user's events from 1, ordered by time, stage, product and session, nulls first."""
    event_cols = ["event_ts", "event_type", "product_id", "user_session"]
    events = detail.select("user_id", *event_cols, stage_index().alias("stage"))
    is_hot_key = hot_keys(events, "user_id")
    user_window = Window.partitionBy("user_id").orderBy(*_EVENT_ORDER)
    regular_events = events.filter(~is_hot_key).withColumn(
        "event_seq", row_number().over(user_window)
    )
    numbered = regular_events.union(_number_events_by_hour(events.filter(is_hot_key)))
    return numbered.select("user_id", "event_seq", *event_cols)
