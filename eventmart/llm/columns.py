"""Column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, translate, xxhash64


def ascii_lower(text: Column | str, to_spaces: str = "") -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version.

    Each character in `to_spaces` is replaced with a space in the same pass.
    """
    return translate(
        text, ascii_uppercase + to_spaces, ascii_lowercase + " " * len(to_spaces)
    )


def document_key() -> Column:
    """Return a non-null composite key that distinguishes documents even with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter rows on `text` with `filter_fn`, returning only the original columns, unchanged."""
    return filter_fn(docs.select(struct("*").alias("row"), "text")).select("row.*")
