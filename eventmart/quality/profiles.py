"""Data profiling for staged events and CSV records before they are loaded."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    length,
    lit,
    percentile,
    struct,
    trim,
    when,
)

from eventmart import schemas
from eventmart.operators.cleaning import Validity, event_day, has_usable_price, to_raw
from eventmart.sources.records import (
    HEADER_FIRST_FIELD,
    NUMERIC_FIELDS,
    CsvDialect,
    try_cast_numeric,
    cast_with_defects,
)
from eventmart.sources.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, blank and exact distinct counts, mode frequency and max length.

    All columns are counted in one scan and one shuffle. Each cell is unpivoted into a row with one
    value column per data type, which avoids casts and loss of precision.
    """
    value_columns = {
        data_type: f"value_{index}"
        for index, data_type in enumerate({f.dataType: 0 for f in df.schema})
    }
    value_columns.setdefault(schemas.TEXT, "value_text")

    def build_cell_struct(index: int) -> Column:
        field = df.schema[index]
        values = (
            (
                df[index] if data_type == field.dataType else lit(None).cast(data_type)
            ).alias(name)
            for data_type, name in value_columns.items()
        )
        return struct(
            lit(index).alias("column_no"), df[index].isNull().alias("is_null"), *values
        )

    def count_when(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    text_value = col(value_columns[schemas.TEXT])
    is_null = col("is_null")
    column_no = col("column_no")
    is_text = lit([field.dataType == schemas.TEXT for field in df.schema])[column_no]
    value_counts = (
        df.select(inline(array(*map(build_cell_struct, range(len(df.columns))))))
        .groupBy("column_no", "is_null", *value_columns.values())
        .count()
    )
    # Ensure one output row per column even when the input is empty.
    placeholder_rows = df.sparkSession.range(
        len(df.columns), numPartitions=1
    ).selectExpr("int(id) AS column_no", "true AS is_null", "0 AS count")
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            lit(df.columns)[column_no].alias("column_name"),
            F.sum("count").alias("row_cnt"),
            F.sum(count_when(is_null)).alias("null_cnt"),
            count_if(~is_null).alias("distinct_cnt"),
            F.max(count_when(~is_null)).alias("top_cnt"),
            when(is_text, F.sum(count_when(trim(text_value) == ""))).alias("blank_cnt"),
            F.max(length(text_value)).alias("max_length"),
        )
        .drop("column_no")
    )


def audit_dropped_rows(staged: DataFrame, rules: Validity = Validity()) -> DataFrame:
    """Count staged rows by day and outcome: `kept`, or the first validation rule they fail."""

    def fails(rule: Column) -> Column:
        return ~rule.eqNullSafe(True)

    outcome = (
        when(col("event_time") == HEADER_FIRST_FIELD, "header")
        .when(fails(rules.has_time()), "no_time")
        .when(fails(rules.has_known_type()), "bad_type")
        .when(fails(rules.has_real_user()), "bad_user")
        .when(fails(has_usable_price()), "bad_price")
        .otherwise("kept")
    )
    day = when(rules.has_time(), event_day())
    grouped = staged.groupBy(day.alias("dt"), outcome.alias("outcome"))
    return grouped.agg(count("*").alias("row_cnt"))


def detect_daily_volume_anomalies(
    staged: DataFrame,
    first_day: date,
    last_day: date,
    rules: Validity = Validity(),
    baseline_days: int = 7,
) -> DataFrame:
    """Classify each event type's daily volume in a period as `missing`, `low`, `high` or `ok`.

    The baseline is a rolling median of the preceding days, so it is robust to one sale or outage.
    """
    calendar = staged.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(
        date_add(lit(first_day), col("id").cast("int")).cast("string").alias("dt"),
        explode(lit(list(rules.event_types))).alias("event_type"),
    )
    counts = (
        to_raw(staged, rules)
        .groupBy("dt", "event_type")
        .agg(count("*").alias("row_cnt"))
    )
    baseline_window = (
        Window.partitionBy("event_type").orderBy("dt").rowsBetween(-baseline_days, -1)
    )
    row_cnt = col("row_cnt")
    baseline = col("baseline")
    status = (
        when(row_cnt == 0, "missing")
        .when(row_cnt < baseline / 2, "low")
        .when(row_cnt > baseline * 2, "high")
        .otherwise("ok")
    )
    return (
        calendar.join(counts, ["dt", "event_type"], "left")
        .fillna(0, "row_cnt")
        .withColumn("baseline", percentile("row_cnt", 0.5).over(baseline_window))
        .withColumn("status", status)
    )


def diff_resent_events(staged: DataFrame, resent: DataFrame) -> DataFrame:
    """Return events whose row counts differ between staging and their day's latest delivery."""
    resent = resent.dropna(subset="event_time").withColumn("dt", event_day())
    # One row per resent day. Materialize it so Spark knows its size and can broadcast it instead
    # of shuffling by day.
    latest_deliveries = materialize(
        resent.groupBy("dt").agg(F.max("delivery_no").alias("delivery_no"))
    )
    old_events = (
        staged.withColumn("dt", event_day())
        .join(latest_deliveries, "dt")
        .withColumn("is_new", lit(False))
    )
    new_events = resent.join(latest_deliveries, ["dt", "delivery_no"]).withColumn(
        "is_new", lit(True)
    )
    return (
        old_events.unionByName(new_events)
        .groupBy("dt", "delivery_no", *schemas.EVENT_FIELDS)
        .agg(
            count_if(~col("is_new")).alias("staged_cnt"),
            count_if("is_new").alias("resent_cnt"),
        )
        .filter(col("staged_cnt") != col("resent_cnt"))
    )


def profile_cast_failures(records: DataFrame) -> DataFrame:
    """Count nulls, successful casts and failed casts in text records per file and numeric field."""

    def count_cast_outcomes(field: str) -> Column:
        non_null_count = count(field)
        success_count = count(try_cast_numeric(field))
        return struct(
            lit(field).alias("field_name"),
            (count("*") - non_null_count).alias("null_cnt"),
            success_count.alias("ok_cnt"),
            (non_null_count - success_count).alias("failed_cnt"),
        )

    field_stats = array(*map(count_cast_outcomes, NUMERIC_FIELDS)).alias("tallies")
    return (
        records.groupBy("file_name")
        .agg(field_stats)
        .select("file_name", inline("tallies"))
    )


def compare_loaders(
    records: DataFrame, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Compare the daily ODS row and user counts that the two loaders produce from text records.

    The typed loader drops malformed records but keeps those with a null `event_time`; the text
    loader does the opposite. Both are evaluated in a single pass.
    """
    typed_filter = col("defect").isNull()
    text_filter = col("event_time").isNotNull()
    return (
        to_raw(cast_with_defects(records, dialect), Validity(require_time=False))
        .groupBy("dt", "user_id")
        .agg(count_if(typed_filter).alias("typed"), count_if(text_filter).alias("text"))
        .groupBy("dt")
        .agg(
            *(F.sum(loader).alias(f"{loader}_rows") for loader in ("typed", "text")),
            *(
                count_if(col(loader) > 0).alias(f"{loader}_users")
                for loader in ("typed", "text")
            ),
        )
        .filter(col("typed_rows") + col("text_rows") > 0)
        .withColumn("agree", col("typed_rows") == col("text_rows"))
    )
