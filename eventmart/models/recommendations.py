"""Recommend products based on popularity and user affinity.

The probability that a product is a user's next first-time purchase is a three-component mixture:

* popularity: the product's share of interest across all users;
* category affinity: the user's share of interest in the product's category (`taste`), multiplied
  by the product's popularity within that category;
* product affinity: the user's share of interest in the product itself (`own`).

Shares are computed from views, carts and purchases. The mixture weights maximize the likelihood of
purchases in the last days of history, given the preceding days.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    log1p,
    row_number,
    sequence,
    shiftright,
    struct,
)

from eventmart.functions.events import is_purchase, stage_counts, sum_columns
from eventmart.functions.rates import stabilize_double
from eventmart.models.measures import save_metrics
from eventmart.operators.joins import join_on
from eventmart.operators.ordered import fold_around, total
from eventmart.sources.files import Location
from eventmart.sources.scratch import Scratch, materialize

# Mixture weights for popularity, category affinity and product affinity.
Weights = tuple[float, float, float]

USER_PRODUCT_KEY = ("user_id", "product_id")
# A ranking covers the products of one category, or all products when `shop_wide` is true.
_RANKING_KEY = ("shop_wide", "category")
# Smoothing term added to each user's total interest so that a single view has little effect.
_PRIOR_INTEREST = 3
# Each buyer counts as this many additional visitors in a product's popularity.
_BUYER_WEIGHT = 5
# Grid search candidates. The first is the default when there are no purchases to tune on.
_WEIGHT_GRID = [(0.4, 0.5, 0.1)] + [
    (popularity / 10, (10 - popularity - product_affinity) / 10, product_affinity / 10)
    for product_affinity in range(1, 9)
    for popularity in range(1, 10 - product_affinity)
]


def _before(day: date) -> Column:
    return col("event_ts") < lit(day.isoformat()).cast("timestamp_ntz")


def _blended_score_sql(weights: Weights) -> str:
    w_popularity, w_category, w_product = weights
    return f"({w_popularity}D * overall + {w_category}D * taste * in_category + {w_product}D * own)"


def _rank_products(
    products: DataFrame, partition_cols: tuple[str, ...], count_col: str
) -> DataFrame:
    """Add a 1-based rank (`place`) by descending `count_col`, breaking ties by lowest product ID."""
    keyed = products.withColumn("_fewer", -col(count_col))
    block = struct("_fewer", shiftright("product_id", 16))
    ranked = fold_around(
        keyed, partition_cols, block, ["product_id"], before={"place": total(lit(1))}
    )
    return ranked.withColumn("place", col("place") + 1).drop("_fewer")


def _candidate_depth(k: int) -> Column:
    """Explode to ranks 1 through `bought + k`, enough to cover `k` unpurchased products."""
    return explode(sequence(lit(1).cast("long"), col("bought") + k))


def _top_k_per_user(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    ranked = candidates.withColumn("rec_rank", row_number().over(window))
    return ranked.filter(col("rec_rank") <= k).select(
        "user_id", "rec_rank", "product_id", "score"
    )


def _compute_interest(events: DataFrame) -> DataFrame:
    """Compute an `interest` score and a 0/1 `bought` flag for each user-product pair."""
    bought = (col("purchase_cnt") > 0).cast("long")
    interest = log1p("view_cnt") + 2 * log1p("cart_cnt") + bought
    return (
        events.groupBy(*USER_PRODUCT_KEY)
        .agg(*stage_counts(), F.max("category_id").alias("category"))
        .select(
            *USER_PRODUCT_KEY,
            "category",
            bought.alias("bought"),
            interest.alias("interest"),
        )
    )


def _product_shares(interactions: DataFrame, scratch: Scratch) -> DataFrame:
    products, metrics = scratch.store_measured(
        interactions.groupBy("product_id").agg(
            coalesce(F.max("category"), lit(-1)).alias("category"),
            F.sum("bought").alias("buyers"),
            F.sum(1 + _BUYER_WEIGHT * col("bought")).alias("fans"),
        ),
        fans=F.sum("fans"),
    )
    categories = products.groupBy("category").agg(F.sum("fans").alias("category_fans"))
    return join_on(products, categories, ["category"]).select(
        *products.columns,
        (col("fans") / (metrics["fans"] or 1)).alias("overall"),
        (col("fans") / col("category_fans")).alias("in_category"),
    )


def _user_shares(interactions: DataFrame) -> DataFrame:
    user_totals = interactions.groupBy("user_id").agg(
        (F.sum("interest") + _PRIOR_INTEREST).alias("all")
    )
    affinity = stabilize_double(col("interest") / col("all")).alias("own")
    return join_on(interactions, user_totals, ["user_id"]).select(
        *USER_PRODUCT_KEY, "bought", affinity
    )


@dataclass(frozen=True)
class TasteModel:
    """Mixture model over `products` (popularity, category) and `interests` (product affinities)."""

    products: DataFrame
    interests: DataFrame
    weights: Weights = _WEIGHT_GRID[0]

    def tastes(self) -> DataFrame:
        """Return the affinity and number of products purchased for each user and category."""
        return (
            join_on(self.interests, self.products, ["product_id"])
            .groupBy("user_id", "category")
            .agg(stabilize_double(F.sum("own")).alias("taste"), *sum_columns("bought"))
        )

    def likeliest_weights(self, purchases: DataFrame) -> Weights:
        """Grid search for the weights that maximize the likelihood of later first-time `purchases`."""
        components = (
            join_on(purchases, self.products, ["product_id"])
            .join(self.interests, list(USER_PRODUCT_KEY), "left")
            .join(self.tastes().drop("bought"), ["user_id", "category"], "left")
            .fillna(0, ["bought", "own", "taste"])
            .filter("bought = 0")
        )
        log_likelihoods = components.selectExpr(
            *(f"sum(ln{_blended_score_sql(w)})" for w in _WEIGHT_GRID)
        ).first()
        return max(
            zip(_WEIGHT_GRID, log_likelihoods), key=lambda trial: trial[1] or 0.0
        )[0]

    def recommend(self, k: int = 10) -> DataFrame:
        """Return the top `k` unpurchased products for each user.

        For products the user has not interacted with, the score is monotonic in popularity within
        each ranking. The exact top `k` therefore come from the user's past interactions and the top
        of their rankings, which avoids a cross join between users and the full catalog.
        """
        score = expr(_blended_score_sql(self.weights))
        with Scratch(self.products.sparkSession, "charts") as scratch:
            rankings, user_rankings = self._charts(k, scratch)
            interacted = join_on(self.interests, self.products, ["product_id"])
            category_affinities = user_rankings.filter("NOT shop_wide").drop("bought")
            interacted = join_on(
                interacted, category_affinities, ["user_id", "category"]
            )
            popular = join_on(
                user_rankings.withColumn("place", _candidate_depth(k)),
                rankings,
                [*_RANKING_KEY, "place"],
            )
            interacted, popular = (
                df.filter(score >= col("floor")).select(
                    *USER_PRODUCT_KEY, "bought", score.alias("score")
                )
                for df in (interacted, popular.withColumn("bought", lit(0)))
            )
            candidates = interacted.union(popular).groupBy(*USER_PRODUCT_KEY)
            candidates = candidates.agg(
                F.max("score").alias("score"), *sum_columns("bought")
            )
            return materialize(_top_k_per_user(candidates.filter("bought = 0"), k))

    def _charts(self, k: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
        """Return popularity rankings truncated to the required depth, and each user's ranking keys.

        The top `bought + k` of any ranking include at least `k` unpurchased products. A user's
        highest score at that rank is therefore a lower bound (`floor`), and candidates below it
        can be pruned before the shuffle.
        """
        shop_wide = {"shop_wide": lit(True), "category": lit(0)}
        products = self.products.withColumns({"shop_wide": lit(False), "own": lit(0.0)})
        rankings = _rank_products(
            products.union(products.withColumns(shop_wide)), _RANKING_KEY, "fans"
        )
        purchase_counts = self.interests.filter("bought > 0").groupBy("user_id").count()
        max_purchases = coalesce(purchase_counts.agg(F.max("count")).scalar(), lit(0))
        rankings = scratch.store(rankings.filter(col("place") <= max_purchases + k))

        category_affinities = self.tastes().withColumn("shop_wide", lit(False))
        users = self.interests.groupBy("user_id").agg(
            lit(0.0).alias("taste"), *sum_columns("bought")
        )
        user_rankings = category_affinities.unionByName(users.withColumns(shop_wide))
        rank_cutoffs = user_rankings.withColumn("place", col("bought") + k)
        threshold = F.max(expr(_blended_score_sql(self.weights))).over(
            Window.partitionBy("user_id")
        )
        thresholds = join_on(
            rank_cutoffs, rankings, [*_RANKING_KEY, "place"], "left"
        ).select(*user_rankings.columns, coalesce(threshold, lit(0.0)).alias("floor"))
        return rankings, scratch.store(thresholds)

    def best_sellers(self, users: DataFrame, k: int = 10) -> DataFrame:
        """Return a baseline of the top `k` unpurchased products by buyer count for each of `users`."""
        purchase_counts = self.interests.groupBy("user_id").agg(*sum_columns("bought"))
        user_ranks = purchase_counts.join(users, "user_id", "semi").withColumn(
            "place", _candidate_depth(k)
        )
        candidates = join_on(
            user_ranks, _rank_products(self.products, (), "buyers"), ["place"]
        )
        unpurchased = candidates.join(
            self.interests.filter("bought > 0"), list(USER_PRODUCT_KEY), "anti"
        )
        return _top_k_per_user(unpurchased.withColumn("score", col("buyers")), k)

    def save(self, path: str) -> None:
        model_dir = Location(self.products.sparkSession, path)
        self.products.write.parquet((model_dir / "products").path)
        self.interests.write.parquet((model_dir / "interests").path)
        (model_dir / "weights.json").write_json(self.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TasteModel":
        model_dir = Location(spark, path)
        tables = (
            spark.read.parquet((model_dir / name).path)
            for name in ("products", "interests")
        )
        return cls(*tables, tuple((model_dir / "weights.json").read_json()))


def _purchases(events: DataFrame) -> DataFrame:
    return events.filter(is_purchase()).select(*USER_PRODUCT_KEY).distinct()


def fit(history: DataFrame, tuning_start: date, scratch: Scratch) -> TasteModel:
    """Compute shares over the full history and tune the weights on days from `tuning_start` on."""
    training = scratch.store(_compute_interest(history.filter(_before(tuning_start))))
    purchases = scratch.store(_purchases(history.filter(~_before(tuning_start))))
    buyer_interactions = training.join(
        purchases.select("user_id").distinct(), "user_id", "semi"
    )
    tuning_model = TasteModel(
        _product_shares(training, scratch),
        scratch.store(_user_shares(buyer_interactions)),
    )
    weights = tuning_model.likeliest_weights(purchases)

    interactions = scratch.store(_compute_interest(history))
    return TasteModel(
        _product_shares(interactions, scratch), _user_shares(interactions), weights
    )


def hits(
    model: TasteModel, recommendations: DataFrame, holdout: DataFrame, k: int
) -> dict[str, int]:
    """Count users who bought a recommended product in `holdout`, for the model and the baseline."""
    purchases = _purchases(holdout)
    baseline = model.best_sellers(purchases.select("user_id").distinct(), k)
    combined = recommendations.select(
        *USER_PRODUCT_KEY, lit("model").alias("kind")
    ).union(baseline.select(*USER_PRODUCT_KEY, lit("best_sellers")))
    counts = (
        combined.join(purchases, list(USER_PRODUCT_KEY))
        .groupBy("kind")
        .agg(count_distinct("user_id"))
    )
    return {"model": 0, "best_sellers": 0} | dict(counts.collect())


def product_recommendations(
    detail: DataFrame, cutoff: date, model_path: str, k: int = 10, tuning_days: int = 14
) -> DataFrame:
    """Train on events before `cutoff` and recommend `k` products to each user in those events.

    The model is saved at `model_path`, which must not exist yet.
    """
    spark = detail.sparkSession
    events = detail.dropna(subset="product_id")
    with Scratch(spark, "tastes") as scratch:
        history = events.filter(_before(cutoff))
        fit(history, cutoff - timedelta(tuning_days), scratch).save(model_path)
    model = TasteModel.load(spark, model_path)
    recommendations = model.recommend(k)
    holdout_hits = hits(model, recommendations, events.filter(~_before(cutoff)), k)
    save_metrics(spark, model_path, cutoff, hits=holdout_hits)
    return recommendations
