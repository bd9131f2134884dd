"""Parse CSV records into typed events.

A *text record* is the nine event fields as strings, plus `misshapen_line`: the raw line if it has
the wrong number of fields, otherwise null. Numeric fields are cast here rather than by the CSV
reader, whose detection of malformed records depends on which columns a query selects.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    regexp_count,
    regexp_replace,
    when,
)

from eventmart import schemas

TEXT_RECORD_SCHEMA = schemas.columns(schemas.TEXT_STAGING, misshapen_line=schemas.TEXT)
NUMERIC_FIELDS = ("product_id", "category_id", "price", "user_id")
# In-progress uploads have an additional suffix.
FINISHED_SUFFIX = ".csv"
# The first field of a header line.
HEADER_FIRST_FIELD = "event_time"

# Stricter than a cast, which would also accept padding, "NaN", "1d" or a hexadecimal float.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


@dataclass(frozen=True)
class CsvDialect:
    """The delimiter and quoting settings of an export. Multiline records are not supported."""

    separator: str = ","
    quote: str = '"'
    escape: str = "\\"

    @property
    def header(self) -> str:
        return self.separator.join(schemas.EVENT_FIELDS)

    def options(self) -> dict[str, str]:
        """Return Spark CSV options that parse lines into text records without rejecting any."""
        return {
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.escape,
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "misshapen_line",
            # With pruning on, the parser stops counting fields at the last one selected.
            "columnPruning": "false",
        }

    def field_count(self, line: Column) -> Column:
        """Count the fields in a line, ignoring separators inside quoted fields."""
        sep, quote, escape = map(re.escape, (self.separator, self.quote, self.escape))
        quoted_pattern = (
            f"(?<=^|{sep}){quote}(?:{escape}[{quote}{escape}]|[^{quote}])*+"
        )
        return regexp_count(regexp_replace(line, quoted_pattern, ""), lit(sep)) + 1


def is_finished_file() -> Column:
    return col("file_name").endswith(FINISHED_SUFFIX)


def contains_record(dialect: CsvDialect) -> Column:
    """Match non-empty, non-header lines. Concatenated exports repeat the header mid-file."""
    line = col("line")
    return (line != "") & ~line.startswith(HEADER_FIRST_FIELD + dialect.separator)


def _is_in_body() -> Column:
    return is_finished_file() & (col("line_no") != 1)


def is_record_line(dialect: CsvDialect = CsvDialect()) -> Column:
    """Match all numbered lines except headers, empty lines and lines of incomplete uploads."""
    return _is_in_body() & contains_record(dialect)


def split_records(
    body: DataFrame, dialect: CsvDialect = CsvDialect(), keep_all: bool = False
) -> DataFrame:
    """Parse each `line` into text record columns. Drop non-record lines unless `keep_all`."""
    fields = from_csv("line", TEXT_RECORD_SCHEMA.simpleString(), dialect.options())
    lines = body if keep_all else body.filter(contains_record(dialect))
    # Using a generator parses each line once instead of inlining the parse into later filters.
    return lines.select("*", inline(array(fields)))


def parse_lines(
    lines: DataFrame, dialect: CsvDialect = CsvDialect(), keep_all: bool = False
) -> DataFrame:
    """Parse numbered lines into text records, keeping `file_name`, `line_no` and `line`.

    With `keep_all`, non-record lines are retained with a null `line` and null fields.
    """
    if keep_all:
        lines = lines.withColumn("line", when(is_record_line(dialect), col("line")))
        return split_records(lines, dialect, keep_all=True)
    return split_records(lines.filter(_is_in_body()), dialect)


def try_cast_numeric(field: str) -> Column:
    """Cast a numeric field of a text record to its declared type, or to null if it is invalid."""
    data_type = schemas.STAGING[field].dataType
    pattern = _DECIMAL_PATTERN if data_type == schemas.DOUBLE else _INTEGER_PATTERN
    return when(col(field).rlike(pattern), col(field).try_cast(data_type))


def cast_permissively(records: DataFrame) -> DataFrame:
    """Cast the numeric fields, setting invalid values to null without dropping any record."""
    typed_records = records.withColumns(
        {field: try_cast_numeric(field) for field in NUMERIC_FIELDS}
    )
    return typed_records.drop("misshapen_line")


def cast_with_defects(
    records: DataFrame, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Cast the numeric fields and add each record's first `defect`, or null if well-formed."""
    raw_columns = {field: f"_{field}_text" for field in NUMERIC_FIELDS}
    typed_records = records.withColumns(
        {field: try_cast_numeric(field) for field in NUMERIC_FIELDS}
        | {raw_column: col(field) for field, raw_column in raw_columns.items()}
    )
    malformed_line = col("misshapen_line")
    has_too_few_fields = dialect.field_count(malformed_line) < len(schemas.EVENT_FIELDS)
    defect = when(
        malformed_line.isNotNull(),
        when(has_too_few_fields, "too_few_fields").otherwise("too_many_fields"),
    )
    for field, raw_column in raw_columns.items():
        defect = defect.when(
            col(raw_column).isNotNull() & col(field).isNull(), f"bad_{field}"
        )
    return typed_records.withColumn("defect", defect).drop(
        "misshapen_line", *raw_columns.values()
    )


def filter_well_formed(typed_records: DataFrame) -> DataFrame:
    """Return the records from `cast_with_defects` that have no defect."""
    return typed_records.filter(col("defect").isNull()).drop("defect")
