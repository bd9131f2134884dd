"""Generate within-group pairs using tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)


def tiled_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    size_col: str,
    tile: int = 256,
) -> DataFrame:
    """Return all pairs of members in the same group as `group_cols`, `a` and `b`, with `a < b`.

    `size_col` holds the group's member count. Each group is hashed into buckets of about `tile`
    members, and each pair of buckets gets its own shuffle key, so no task holds an entire large
    group. Callers should prune their groups first, keeping a large one only if its pairs are
    needed in the result.
    """
    num_buckets = ceil(col(size_col) / tile).cast("int")
    replicated = members.select(
        *group_cols,
        member_col,
        pmod(F.hash(member_col), num_buckets).alias("_own"),
        explode(sequence(lit(0), num_buckets - 1)).alias("_other"),
    )
    bucket = col("_own")
    other_bucket = col("_other")
    tiles = replicated.groupBy(
        *group_cols,
        least(bucket, other_bucket).alias("_row"),
        greatest(bucket, other_bucket).alias("_column"),
    ).agg(
        collect_list(when(bucket <= other_bucket, col(member_col))).alias("_left"),
        collect_list(when(bucket >= other_bucket, col(member_col))).alias("_right"),
    )
    x, y = col("_x"), col("_y")
    return (
        tiles.withColumn("_x", explode("_left"))
        .withColumn("_y", explode("_right"))
        .filter((col("_row") != col("_column")) | (x < y))
        .select(*group_cols, least(x, y).alias("a"), greatest(x, y).alias("b"))
    )
