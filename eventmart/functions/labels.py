"""Report labels for free-text attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, trim

UNKNOWN = "unknown"


def or_unknown(text: Column) -> Column:
    """Replace null or empty strings with `unknown`."""
    return coalesce(nullif(text, lit("")), lit(UNKNOWN))


def normalize_label(col_name: str) -> Column:
    """Trim and lowercase a column, returning `unknown` if the result is null or empty."""
    return or_unknown(lower(trim(col_name)))
