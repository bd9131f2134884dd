"""Equi-joins for nullable or heavily skewed join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

_JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each key column.

    Also use this to join events to their own aggregate. A plain join would reuse the aggregate's
    partitioning, which prevents adaptive query execution from splitting a hot key. Null-safe keys
    force a separate shuffle on each side, so Spark can broadcast a side that turns out to be
    small at runtime, or else split the skewed partitions.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def side_by_side(*metric_dfs: DataFrame, key: str = "dt") -> DataFrame:
    """Combine metric DataFrames that each have one row per `key`, filling missing values with 0.

    Equivalent to a full outer join, implemented as a union and a single aggregation.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    metric_cols = [name for name in unioned.columns if name != key]
    return unioned.groupBy(key).agg(
        *(coalesce(F.max(c), lit(0)).alias(c) for c in metric_cols)
    )
