"""Market basket analysis. A basket is the set of distinct products purchased in one session."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
)

from eventmart.functions.events import SESSION_KEY, has_session, is_purchase
from eventmart.operators.joins import join_on
from eventmart.operators.pairs import tiled_pairs
from eventmart.sources.scratch import Scratch, materialize


@dataclass(frozen=True)
class Baskets:
    """Basket `items` (`basket`, `product_id` and basket `size`) and the total basket `count`."""

    items: DataFrame
    count: int

    @classmethod
    def of(cls, detail: DataFrame, scratch: Scratch) -> "Baskets":
        """Build baskets from purchase events and materialize them in `scratch`."""
        purchases = detail.filter(
            is_purchase() & has_session() & col("product_id").isNotNull()
        )
        items = purchases.select(*SESSION_KEY, "product_id").distinct()
        sizes = items.groupBy(*SESSION_KEY).agg(
            F.count("*").alias("size"), F.min("product_id").alias("lead")
        )
        stored, metrics = scratch.store_measured(
            join_on(items, sizes, SESSION_KEY),
            count=count_if(col("product_id") == col("lead")),
        )
        items = stored.select(
            struct(*SESSION_KEY).alias("basket"), "product_id", "size"
        )
        return cls(items, metrics["count"])

    def common(self, min_baskets: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
        """Return products in at least `min_baskets` baskets and their multi-item basket rows."""
        if min_baskets < 2:
            raise ValueError("a pair must be required to occur in at least two baskets")
        products = self.items.groupBy("product_id").agg(F.count("*").alias("baskets"))
        products = scratch.store(products.filter(col("baskets") >= min_baskets))
        return products, scratch.store(
            self.items.filter("size > 1").join(products, "product_id")
        )


def _pairs_in_overlaps(items: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a superset of the product pairs `a < b` shared by any two baskets in `items`.

    Pairs are generated separately for each basket overlap. If that would produce more pairs than
    the basket itself contains, they are generated once from the union of its overlaps instead.
    """
    memberships = items.select(
        "product_id", "baskets", struct("size", "basket").alias("holder")
    )
    shared_items = tiled_pairs(memberships, ["product_id"], "holder", "baskets")
    shared_items = scratch.store(shared_items.toDF("product_id", "smaller", "larger"))
    overlap_keys = ["larger", "smaller"]
    overlaps = shared_items.groupBy(*overlap_keys).count().filter("count > 1")
    pair_separately = F.sum(F.pow("count", 2)) <= F.pow("larger.size", 2)
    strategies = join_on(
        overlaps,
        overlaps.groupBy("larger").agg(pair_separately.alias("apart")),
        ["larger"],
    )
    groups = join_on(shared_items, strategies, overlap_keys).selectExpr(
        "larger",
        "if(apart, smaller, NULL) AS smaller",
        "if(apart, count, larger.size) AS size",
        "product_id",
    )
    return tiled_pairs(groups.distinct(), overlap_keys, "product_id", "size").select(
        "a", "b"
    )


def _is_rare_item() -> Column:
    """Check whether an item's product frequency is lower than the size of its basket."""
    return col("baskets") < col("size")


def generate_candidate_pairs(items: DataFrame, scratch: Scratch) -> DataFrame:
    """Generate pairs `a < b` that may occur in two baskets. `seen` is 1 per counted occurrence.

    A large basket's pairs would dominate the row count, and nearly all occur only in that basket.
    Each item is therefore expanded on its lower-degree side (Chiba and Nishizeki, 1985): two rare
    items in a basket are paired only if they also co-occur in another, and are counted later.
    """
    rare_items = items.filter(_is_rare_item())
    common_items = items.filter(~_is_rare_item())
    mixed = rare_items.join(
        common_items.selectExpr("basket", "product_id AS other"), "basket"
    )
    return (
        tiled_pairs(common_items, ["basket"], "product_id", "size")
        .selectExpr("a", "b", "1 AS seen")
        .union(
            mixed.selectExpr(
                "least(product_id, other)", "greatest(product_id, other)", "1"
            )
        )
        .union(_pairs_in_overlaps(rare_items, scratch).withColumn("seen", lit(0)))
    )


def _find_frequent_pairs(
    products: DataFrame, items: DataFrame, min_baskets: int, scratch: Scratch
) -> DataFrame:
    """Return pairs `a < b` in at least `min_baskets` baskets, with pair and per-product counts."""
    candidates = (
        generate_candidate_pairs(items, scratch)
        .groupBy("a", "b")
        .agg(F.sum("seen").alias("seen"))
    )
    candidates = scratch.store(candidates)
    rare_items = items.filter(_is_rare_item())
    rare_pairs = (
        candidates.join(rare_items.selectExpr("product_id AS a", "basket"), "a")
        .join(
            rare_items.selectExpr("product_id AS b", "basket"), ["b", "basket"], "semi"
        )
        .selectExpr("a", "b", "1L AS seen")
    )
    pairs = (
        candidates.union(rare_pairs)
        .groupBy("a", "b")
        .agg(F.sum("seen").alias("pair_baskets"))
    )
    pairs = pairs.filter(col("pair_baskets") >= min_baskets)
    for side in "ab":
        pairs = pairs.join(products.toDF(side, f"baskets_{side}"), side)
    return pairs


def co_purchase_pairs(detail: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that share at least `min_baskets` baskets, with confidence and lift."""
    scratch = Scratch(detail.sparkSession, "baskets")
    baskets = Baskets.of(detail, scratch)
    pairs = _find_frequent_pairs(
        *baskets.common(min_baskets, scratch), min_baskets, scratch
    )
    pair_count = col("pair_baskets").cast("double")
    count_a = col("baskets_a").cast("double")
    count_b = col("baskets_b").cast("double")
    return pairs.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count * baskets.count / (count_a * count_b)).alias("lift"),
    )


def _frequent_itemsets_by_size(
    items: DataFrame, pairs: DataFrame, min_count: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield frequent itemsets (`members`, `basket_cnt`) of increasing size, starting with pairs.

    An itemset is a `prefix` plus a `last` product, ordered by ascending frequency so that popular
    products start few itemsets. Two frequent itemsets with the same basket and prefix are merged
    if their last products form a frequent pair. Baskets stay as rows and are never collected.
    """
    a, b = (struct(col(f"baskets_{x}").alias("n"), col(x).alias("id")) for x in "ab")
    ordered_pair = least(a, b)["id"].alias("last"), greatest(a, b)["id"].alias("next")
    extensions = scratch.store(
        pairs.select(*ordered_pair, col("pair_baskets").alias("basket_cnt"))
    )
    frequent = extensions.selectExpr(
        "array(last) AS prefix", "next AS last", "basket_cnt"
    )
    occurrences = items.selectExpr(
        "basket", "array()::array<long> AS prefix", "product_id AS last"
    )

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        siblings = itemsets.withColumnRenamed("last", "next")
        return (
            itemsets.join(extensions.select("last", "next"), "last")
            .join(siblings, ["basket", "prefix", "next"], "semi")
            .selectExpr(
                "basket", "array_append(prefix, last) AS prefix", "next AS last"
            )
        )

    occurrences = extend_itemsets(occurrences)
    for size in itertools.count(2):
        yield frequent.selectExpr(
            "sort_array(array_append(prefix, last)) AS members", "basket_cnt"
        )
        # A frequent itemset of the next size requires `size + 1` frequent subsets of this size.
        if frequent.count() <= size:
            return
        candidates = scratch.store(extend_itemsets(scratch.store(occurrences)))
        counts = candidates.groupBy("prefix", "last").agg(
            F.count("*").alias("basket_cnt")
        )
        frequent = scratch.store(counts.filter(col("basket_cnt") >= min_count))
        occurrences = candidates.join(frequent, ["prefix", "last"], "semi")


def frequent_baskets(
    detail: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 5000)
) -> DataFrame:
    """Return itemsets of any size that meet both the `min_baskets` and `min_support` thresholds.

    Itemsets grow by one product per pass. A prefix tree, as in MLlib's FP-growth, would be as deep
    as the largest basket and overflow the stack on a very large one.
    """
    with Scratch(detail.sparkSession, "baskets") as scratch:
        baskets = Baskets.of(detail, scratch)
        min_count = max(min_baskets, math.ceil(baskets.count * min_support))
        products, items = baskets.common(min_count, scratch)
        pairs = _find_frequent_pairs(products, items, min_count, scratch)
        singletons = products.selectExpr(
            "array(product_id) AS members", "baskets AS basket_cnt"
        )
        larger_sets = _frequent_itemsets_by_size(
            items.filter("size > 2"), pairs, min_count, scratch
        )
        itemsets = reduce(DataFrame.union, larger_sets, singletons)
        return materialize(
            itemsets.select(
                array_join(col("members").cast("array<string>"), ",").alias("products"),
                F.size("members").alias("set_size"),
                "basket_cnt",
                (col("basket_cnt") / max(baskets.count, 1)).alias("support"),
            )
        )
