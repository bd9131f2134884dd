"""Date and time arithmetic on TIMESTAMP_NTZ columns.

`date_trunc`, `unix_timestamp` and `timestampdiff` convert these values through the session time
zone, which shifts any that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, substring, trunc, when

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Source timestamp format: yyyy-MM-dd HH:mm:ss, year 1 or later, with an optional " UTC" suffix.
_EVENT_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d( UTC)?\z"


def parse_event_time(col_name: str = "event_time") -> Column:
    """Parse a source timestamp, returning null for any other format or an invalid date or time."""
    text = col(col_name)
    return when(
        text.rlike(_EVENT_TIME), substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_seconds(col_name: str = "event_ts") -> Column:
    """Return whole seconds since the Unix epoch."""
    return (col(col_name) - _epoch()).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    return _epoch() + seconds.cast("interval second")


def seconds_between(start_col: str, end_col: str) -> Column:
    return (col(end_col) - col(start_col)).cast("long")


def time_slot(bucket_seconds: int, col_name: str = "event_ts") -> Column:
    """Return the timestamp's bucket index, using buckets of width `bucket_seconds`."""
    return floor(epoch_seconds(col_name) / bucket_seconds)


def hour_of(col_name: str = "event_ts") -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_seconds(time_slot(HOUR, col_name) * HOUR)


def date_of(col_name: str = "event_ts") -> Column:
    return col(col_name).cast("date")


def week_of(col_name: str = "event_ts") -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(date_of(col_name), "week")
