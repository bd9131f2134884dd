"""Validate and transform staged records into the raw (ODS) and detail (DWD) layers.

Every step is a filter or a projection, so it needs no shuffle and also works on streaming input.
Events have no ID and are not deduplicated: duplicate rows are kept and counted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, split, substring

from eventmart import schemas
from eventmart.functions.events import STAGES, is_purchase
from eventmart.functions.times import parse_event_time
from eventmart.sources.records import HEADER_FIRST_FIELD


@dataclass(frozen=True)
class Validity:
    """Checks that a staged record must pass to enter the raw layer."""

    event_types: tuple[str, ...] = STAGES
    # Valid IDs are far higher. A low value indicates misaligned columns, with a price in `user_id`.
    user_id_above: int = 100_000
    # If false, records without an event time are kept in the null `dt` partition.
    require_time: bool = True

    def has_time(self) -> Column:
        return ~col("event_time").isin("", HEADER_FIRST_FIELD)

    def has_known_type(self) -> Column:
        return col("event_type").isin(*self.event_types)

    def has_real_user(self) -> Column:
        return col("user_id") > self.user_id_above

    def holds(self) -> Column:
        is_valid = self.has_known_type() & self.has_real_user()
        return is_valid & self.has_time() if self.require_time else is_valid


def event_day() -> Column:
    """Return the partition value: the first 10 characters of `event_time`, even if not a date."""
    return substring("event_time", 1, 10)


def has_usable_price() -> Column:
    """Require a positive price for purchases. Views and carts may have any price, including null."""
    return ~is_purchase() | (col("price") > 0)


def category_levels(depth: int = 3) -> dict[str, Column]:
    """Split `category_code` on dots into `category_l1` and deeper. Missing levels are null."""
    levels = split("category_code", r"\.", depth + 1)
    return {f"category_l{index + 1}": get(levels, index) for index in range(depth)}


def to_raw(staged: DataFrame, rules: Validity = Validity()) -> DataFrame:
    """Keep valid staged records and add the `dt` partition column."""
    return staged.filter(rules.holds()).withColumn("dt", event_day())


def to_detail(raw: DataFrame) -> DataFrame:
    """Parse timestamps and category levels, dropping purchases without a positive price."""
    derived_cols = {"event_ts": parse_event_time(), **category_levels()}
    return (
        raw.filter(has_usable_price())
        .withColumns(derived_cols)
        .select(*schemas.DWD.names)
    )


def clean(staged: DataFrame, rules: Validity = Validity()) -> DataFrame:
    """Validate staged records and transform them directly into detail rows."""
    return to_detail(to_raw(staged, rules))
