"""Compare the contents of two tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, md5, struct, to_json, unhex


def differing_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Count `missing_rows` and `surplus_rows` in `actual` relative to `expected` for each `dt`.

    Duplicates are matched one-to-one and the comparison is null-safe. Only a 128-bit hash of each
    distinct row is shuffled, and heavily duplicated rows are shuffled only once per task.
    """
    row_hash = unhex(md5(to_json(struct(*expected.columns)))).alias("digest")
    count_diff = col("balance")
    return (
        expected.select("dt", row_hash, lit(-1).alias("balance"))
        .union(actual.select("dt", row_hash, lit(1)))
        .groupBy("dt", "digest")
        .agg(F.sum(count_diff).alias("balance"))
        .groupBy("dt")
        .agg(
            F.sum(greatest(-count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("surplus_rows"),
        )
    )
