"""Predict whether a product just added to the cart will be purchased in the same session."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from eventmart.functions.events import (
    SESSION_KEY,
    STAGE_COUNTS,
    has_session,
    is_cart,
    is_purchase,
    stage_counts,
)
from eventmart.functions.times import date_of
from eventmart.models.classifier import Classifier, evaluate_scores
from eventmart.models.propensity import aggregate_user_days
from eventmart.models.measures import save_metrics
from eventmart.operators.joins import join_on
from eventmart.operators.ordered import fold_around, total
from eventmart.operators.skew import hot_keys
from eventmart.sources.scratch import materialize

ITEM_KEY = (*SESSION_KEY, "product_id")

# Derived from the item's price, session activity before the cart event, and the user's prior days.
FEATURES = {
    "log_price": "log1p(greatest(price, 0))",
    "session_views": "log1p(session_view_cnt)",
    "session_carts": "log1p(session_cart_cnt)",
    "first_cart": "session_cart_cnt = 0",
    "checked_out": "session_purchase_cnt > 0",
    "cart_rate": (
        "ln((user_cart_cnt + session_cart_cnt + 1) / (user_view_cnt + session_view_cnt + 6))"
    ),
    "buying_rate": "ln((user_purchase_cnt + 2) / (user_cart_cnt + 4))",
}


def _with_prior_counts(
    df: DataFrame, keys: Sequence[str], order_by: str, prefix: str
) -> DataFrame:
    """Add cumulative funnel stage counts per key, excluding the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"{prefix}_{name}": F.sum(name).over(window) - col(name)
        for name in STAGE_COUNTS
    }
    return df.withColumns(sums)


def _running_session_counts(events: DataFrame, is_hot_key: Column) -> DataFrame:
    """Compute each session's cumulative funnel stage counts before each second with events."""
    per_second = events.groupBy(*SESSION_KEY, col("event_ts").alias("cart_ts")).agg(
        *stage_counts()
    )
    sums = {f"session_{name}": total(name) for name in STAGE_COUNTS}
    hot_counts = fold_around(
        per_second.filter(is_hot_key),
        SESSION_KEY,
        date_of("cart_ts"),
        ["cart_ts"],
        before=sums,
    )
    return _with_prior_counts(
        per_second.filter(~is_hot_key), SESSION_KEY, "cart_ts", "session"
    ).unionByName(hot_counts)


def build_cart_features(detail: DataFrame, cutoff: date) -> DataFrame:
    """Return each session's cart items with `cart_ts`, `converted` and point-in-time `FEATURES`.

    Items added before `cutoff` are flagged `is_history` and only count as converted if the purchase
    also occurred before `cutoff`.
    """
    events = detail.filter(has_session()).dropna(subset=["event_ts", "product_id"])
    event_ts = col("event_ts")
    cutoff_ts = lit(cutoff.isoformat()).cast("timestamp_ntz")
    is_history = col("cart_ts") < cutoff_ts
    last_purchase = when(is_history, col("known_purchase")).otherwise(
        col("last_purchase")
    )
    items = (
        events.filter(is_cart() | is_purchase())
        .groupBy(*ITEM_KEY)
        .agg(
            F.min(when(is_cart(), struct(event_ts.alias("cart_ts"), "price"))).alias(
                "cart"
            ),
            F.max(when(is_purchase(), event_ts)).alias("last_purchase"),
            F.max(when(is_purchase() & (event_ts < cutoff_ts), event_ts)).alias(
                "known_purchase"
            ),
        )
        .select("*", "cart.*")
        .dropna(subset="cart_ts")
        .select(
            *ITEM_KEY,
            "cart_ts",
            "price",
            date_of("cart_ts").alias("day"),
            is_history.alias("is_history"),
            (last_purchase >= col("cart_ts")).eqNullSafe(True).alias("converted"),
        )
    )

    prior_counts = {
        (*SESSION_KEY, "cart_ts"): _running_session_counts(
            events, hot_keys(detail, "user_id")
        ),
        ("user_id", "day"): _with_prior_counts(
            aggregate_user_days(events), ["user_id"], "day", "user"
        ),
    }
    for join_keys, counts in prior_counts.items():
        items = join_on(
            items, counts.filter(col("cart_cnt") > 0).drop(*STAGE_COUNTS), join_keys
        )
    features = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    return items.selectExpr(*ITEM_KEY, "cart_ts", "converted", "is_history", *features)


def predict_cart_conversion(
    detail: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on cart items added before `cutoff` and score those added on or after it.

    The model is saved as JSON at `model_path`, which must not exist yet.
    """
    items = materialize(build_cart_features(detail, cutoff))
    model = Classifier.fit(items.filter("is_history"), list(FEATURES), "converted")
    model.save(detail.sparkSession, model_path)
    scored = model.with_score(items.filter("NOT is_history"))
    save_metrics(
        detail.sparkSession,
        model_path,
        cutoff,
        **vars(evaluate_scores(scored, "converted")),
    )
    return scored.select(*ITEM_KEY, "cart_ts", "converted", "score")
