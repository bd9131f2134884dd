"""Learn product embeddings from consecutive product views.

Skip-gram training implicitly factorizes a co-occurrence matrix, but MLlib's Word2Vec keeps all its
vectors on one machine. This module instead uses a random projection of that matrix's powers (Chen
et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019), where
every iteration is a join and a sum.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lit, log, row_number, sqrt

from eventmart.functions.events import is_view
from eventmart.functions.rates import stabilize_double
from eventmart.mining.browsing import product_links
from eventmart.operators.joins import join_on
from eventmart.sources.scratch import Scratch, materialize

# Self-loop weight, which keeps the vectors of linked pairs from oscillating between iterations.
_SELF_WEIGHT = 0.3
# Softmax temperature: this increase in cosine similarity makes a substitute e times as likely.
_TEMPERATURE = 0.05
# Number of top neighbors per product to expand in the two-hop candidate search.
_FANOUT = 5


def _degrees(detail: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the weighted `degree` of every viewed product, keyed by `source`."""
    viewed = (
        detail.filter(is_view())
        .selectExpr("product_id AS source", "0D AS weight")
        .dropna()
    )
    weights = viewed.union(edges.select("source", "weight"))
    return weights.groupBy("source").agg(F.sum("weight").alias("degree"))


def _normalize_weights(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Normalize weights by both endpoint degrees so best sellers are not similar to everything.

    Degrees are smoothed so that an isolated pair of products does not look like a strong cluster.
    """
    smoothed_degrees = degrees.select(
        "source", F.col("degree") + degrees.agg(avg("degree") / 4).scalar()
    )
    joined = join_on(edges, smoothed_degrees.toDF("source", "out"), ["source"])
    joined = join_on(joined, smoothed_degrees.toDF("target", "into"), ["target"])
    return joined.selectExpr(
        "source", "target", "weight / sqrt(out * `into`) AS weight"
    ).union(degrees.select("source", "source", lit(_SELF_WEIGHT)))


def _dot(left: list[str], right: list[str]) -> str:
    return " + ".join(f"{x} * {y}" for x, y in zip(left, right))


def _project_vectors(
    adjacency: DataFrame, vector_cols: list[str], steps: int
) -> DataFrame:
    """Return a unit vector per `product_id`, one column per dimension, propagated `steps` hops."""
    # Derive the initial random signs from a hash of the product ID to avoid a lookup table.
    sign_exprs = (
        f"sign(xxhash64(target, {i})) AS {col}" for i, col in enumerate(vector_cols)
    )
    neighbor_vectors = adjacency.selectExpr("*", *sign_exprs)
    weighted_sums = [expr(f"sum(weight * {col}) AS {col}") for col in vector_cols]
    for _ in range(steps - 1):
        propagated = neighbor_vectors.groupBy(F.col("source").alias("target")).agg(
            *weighted_sums
        )
        neighbor_vectors = join_on(adjacency, propagated, ["target"])
    return (
        neighbor_vectors.groupBy(F.col("source").alias("product_id"))
        .agg(*weighted_sums)
        .withColumn("length", sqrt(expr(_dot(vector_cols, vector_cols))))
        .selectExpr(
            "product_id", *(f"float({col} / length) AS {col}" for col in vector_cols)
        )
    )


def _top_neighbors(
    pairs: DataFrame, vectors: DataFrame, vector_cols: list[str], k: int
) -> DataFrame:
    """Return each product's top `k` (`product_id`, `other_product_id`) pairs with their `similarity`.

    As in skip-gram, the dot product models a neighbor's likelihood relative to its popularity.
    """
    other_cols = {name: f"other_{name}" for name in vectors.columns}
    log_likelihood = stabilize_double(
        F.col("similarity") / _TEMPERATURE + log("other_degree")
    )
    window = Window.partitionBy("product_id").orderBy(
        log_likelihood.desc(), "other_product_id"
    )
    return (
        pairs.join(vectors.withColumnsRenamed(other_cols), "other_product_id")
        .transform(join_on, vectors, ["product_id"])
        .withColumn(
            "similarity",
            expr(_dot(vector_cols, [other_cols[x] for x in vector_cols])).cast(
                "double"
            ),
        )
        .withColumn("place", row_number().over(window))
        .filter(F.col("place") <= k)
        .select("product_id", "other_product_id", "similarity")
    )


def product_vectors(detail: DataFrame, size: int = 32, steps: int = 3) -> DataFrame:
    """Return each viewed product's unit `vector`, best substitute and their cosine `similarity`.

    Candidates are the products viewed directly before or after it, plus the top neighbors of its
    top neighbors. Categories are not used. A product with no edges keeps its random initial vector
    and has a null `substitute_id`.
    """
    vector_cols = [f"x{i}" for i in range(size)]
    pair_cols = ["product_id", "other_product_id"]
    with Scratch(detail.sparkSession, "vectors") as scratch:
        edges = scratch.store(product_links(detail))
        degrees = scratch.store(_degrees(detail, edges))
        vectors = _project_vectors(
            scratch.store(_normalize_weights(edges, degrees)), vector_cols, steps
        )
        vectors = scratch.store(
            vectors.join(degrees.toDF("product_id", "degree"), "product_id")
        )

        adjacent_pairs = edges.select("source", "target").toDF(*pair_cols)
        one_hop = scratch.store(
            _top_neighbors(adjacent_pairs, vectors, vector_cols, _FANOUT).select(
                *pair_cols
            )
        )
        two_hop = one_hop.toDF("product_id", "via").join(
            one_hop.toDF("via", "other_product_id"), "via"
        )
        candidates = one_hop.union(two_hop.select(*pair_cols)).filter(
            "product_id != other_product_id"
        )
        best_matches = _top_neighbors(candidates.distinct(), vectors, vector_cols, 1)
        embeddings = vectors.select("product_id", array(*vector_cols).alias("vector"))
        substitutes = best_matches.withColumnRenamed(
            "other_product_id", "substitute_id"
        )
        return materialize(embeddings.join(substitutes, "product_id", "left"))
