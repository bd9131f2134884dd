"""Jaccard similarity join on product audiences (the users who viewed each product).

A lossless prefix filter generates candidate pairs, MinHash signatures prune unlikely matches, and
the remaining pairs are verified against their full audiences.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from eventmart.functions.events import is_view
from eventmart.operators.joins import join_on
from eventmart.sources.scratch import Scratch, materialize

# Hash functions are evaluated in bands of this size to keep the generated code small.
_BAND_SIZE = 16
_NUM_BANDS = 6
# Tolerance so that floating-point error does not exclude values exactly on a bound.
_EPSILON = 1e-6


def _memberships(
    audiences_df: DataFrame, threshold: float, min_users: int
) -> DataFrame:
    """Return the prefix users of each audience of at least `min_users`, with its size and `reach`.

    Audiences are ordered by ascending user activity. If a user is the first that two audiences
    share, their overlap is bounded by the length of the suffix starting at that user. `reach` is
    the maximum size of the other audience for which that overlap meets the threshold. Crawlers sort
    last, so they are pruned unless they alone are enough to make two products similar.
    """
    activity_df = audiences_df.groupBy("user_id").agg(count("*").alias("activity"))
    members_df = join_on(audiences_df, activity_df, ["user_id"])
    product_window = Window.partitionBy("product_id")
    suffix_size = F.sum("count").over(product_window.orderBy(desc("activity")))
    # Pre-aggregate so the windows process one row per activity level, regardless of audience size.
    levels_df = (
        members_df.groupBy("product_id", "activity")
        .count()
        .withColumn("users", F.sum("count").over(product_window))
        .withColumn(
            "reach", suffix_size * (1 + threshold) / threshold - col("users") + _EPSILON
        )
        .filter(
            (col("users") >= min_users) & (col("reach") >= threshold * col("users"))
        )
    )
    prefix_df = join_on(members_df, levels_df, ["product_id", "activity"])
    return prefix_df.select("user_id", "product_id", "users", "reach")


def generate_candidate_pairs(
    audiences_df: DataFrame, threshold: float, min_users: int, scratch: Scratch
) -> DataFrame:
    """Return candidate pairs (`a`, `b`) with audience sizes, one row per qualifying shared user.

    The smaller audience is joined first to the audience sizes within its `reach`, and then to the
    products of those sizes, so pairs that exceed this bound are never generated.
    """
    members_df = scratch.store(_memberships(audiences_df, threshold, min_users))
    smaller_df = members_df.filter("reach >= users").toDF(
        "user_id", "a", "users_a", "reach_a"
    )
    larger_df = members_df.toDF("user_id", "b", "users_b", "reach_b")
    return (
        join_on(
            smaller_df, larger_df.select("user_id", "users_b").distinct(), ["user_id"]
        )
        .filter("users_b BETWEEN users_a AND reach_a")
        .join(larger_df, ["user_id", "users_b"])
        .filter("users_a <= reach_b AND (users_a < users_b OR a < b)")
        .select("a", "b", "users_a", "users_b")
    )


def _signatures(audiences_df: DataFrame, min_users: int) -> DataFrame:
    """Compute a 4-bit MinHash signature for each product with at least `min_users` viewers."""
    minhashes = (
        f"shiftleft(min(xxhash64(seed, {i})) & 15, {4 * i})" for i in range(_BAND_SIZE)
    )
    bands = sort_array(collect_list(struct("ring", "minima")))
    return (
        audiences_df.withColumn("ring", explode(lit(list(range(_NUM_BANDS)))))
        .withColumn("seed", xxhash64("user_id", "ring"))
        .groupBy("product_id", "ring")
        .agg(count("*").alias("users"), expr(" | ".join(minhashes)).alias("minima"))
        .filter(col("users") >= min_users)
        .groupBy("product_id")
        .agg(bands["minima"])
    )


def _filter_by_signature(
    pairs_df: DataFrame, signatures_df: DataFrame, threshold: float
) -> DataFrame:
    """Drop pairs whose MinHash estimate is over 2.5 standard deviations below the threshold."""
    for side in "ab":
        pairs_df = pairs_df.join(signatures_df.toDF(side, f"minima_{side}"), side)
    xor_exprs = (f"(minima_a[{band}] ^ minima_b[{band}])" for band in range(_NUM_BANDS))
    diff_flags = (
        " | ".join(f"shiftright({bits}, {i})" for i in range(4)) for bits in xor_exprs
    )
    mismatches = sum(
        bit_count(expr(bits).bitwiseAND(int("1" * _BAND_SIZE, 16)))
        for bits in diff_flags
    )
    n_hashes = _BAND_SIZE * _NUM_BANDS
    p_mismatch = (1 - threshold) * 15 / 16
    max_mismatches = n_hashes * p_mismatch + 2.5 * math.sqrt(
        n_hashes * p_mismatch * (1 - p_mismatch)
    )
    return pairs_df.filter(mismatches <= max_mismatches).select(
        "a", "b", "users_a", "users_b"
    )


def similar_products(
    detail: DataFrame, threshold: float = 0.25, min_users: int = 10
) -> DataFrame:
    """Find product pairs whose audiences have a Jaccard similarity of at least `threshold`.

    Audiences smaller than `min_users` are excluded. Metrics for the returned pairs are exact; the
    false negative rate at the threshold is below 1%.
    """
    with Scratch(detail.sparkSession, "similarity") as scratch:
        views_df = detail.filter(is_view() & col("product_id").isNotNull())
        audiences_df = scratch.store(
            views_df.select("product_id", "user_id").distinct()
        )
        pairs_df = generate_candidate_pairs(
            audiences_df, threshold, min_users, scratch
        ).distinct()
        signatures_df = scratch.store(_signatures(audiences_df, min_users))
        pairs_df = scratch.store(
            _filter_by_signature(pairs_df, signatures_df, threshold)
        )

        # Count the exact overlap by joining each pair's smaller audience to its larger one.
        return materialize(
            pairs_df.join(audiences_df.toDF("a", "user_id"), "a")
            .join(audiences_df.toDF("b", "user_id"), ["b", "user_id"])
            .groupBy(*pairs_df.columns)
            .agg(count("*").alias("shared_users"))
            .selectExpr(
                "least(a, b) AS product_a",
                "greatest(a, b) AS product_b",
                "if(a < b, users_a, users_b) AS users_a",
                "if(a < b, users_b, users_a) AS users_b",
                "shared_users",
                "shared_users / (users_a + users_b - shared_users) AS similarity",
            )
            .filter(col("similarity") >= threshold)
        )
