"""DDL helpers for catalog operations that have no PySpark API."""

from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote_literal(value: object) -> str:
    """Quote a value as a SQL string literal, escaping `$` to prevent `${var}` substitution."""
    escaped = (
        str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )
    return f"'{escaped}'"


def create_table_sql(
    table_name: str,
    schema: StructType,
    file_format: str,
    options: Mapping[str, str],
    partition_by: str | None,
) -> str:
    """Build a CREATE TABLE statement without the bucketing and location clauses."""
    columns_sql = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    options_sql = ", ".join(
        f"{quote_literal(key)} {quote_literal(value)}" for key, value in options.items()
    )
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_sql}) USING {file_format}"
    ]
    if options_sql:
        clauses.append(f"OPTIONS ({options_sql})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({partition_by})")
    return " ".join(clauses)


def format_partition_specs(column: str, values: Iterable) -> list[str]:
    """Return one `PARTITION (...)` clause per value."""
    partition_values = (_NULL_PARTITION if value is None else value for value in values)
    return [
        f"PARTITION ({column} = {quote_literal(value)})" for value in partition_values
    ]


def partition_value(folder_name: str) -> str | None:
    """Parse the partition value from a directory name such as `dt=n%2Fa`."""
    value = unquote(folder_name.partition("=")[2])
    return None if value == _NULL_PARTITION else value


def list_partitions(spark: SparkSession, table_name: str) -> list[str | None]:
    """List the partition values in the catalog for a table with a single partition column."""
    partition_rows = spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    return [partition_value(name) for (name,) in sorted(partition_rows)]
