"""Predict each user's propensity to purchase within a given horizon."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    lit,
    log,
    log1p,
    when,
)

from eventmart.functions.events import stage_counts
from eventmart.functions.times import date_of
from eventmart.models.classifier import Classifier, evaluate_scores
from eventmart.models.measures import save_metrics
from eventmart.sources.scratch import Scratch, materialize

FEATURES = ("activity", "silence", "cart_rate", "buying_rate", "recent_buying")
_HALF_LIFE_DAYS = 14


def aggregate_user_days(detail: DataFrame) -> DataFrame:
    """Aggregate funnel stage counts by user and date as input for feature building."""
    timestamped_events = detail.dropna(subset="event_ts")
    return timestamped_events.groupBy("user_id", date_of().alias("day")).agg(
        *stage_counts()
    )


def build_user_features(
    user_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build per-user `FEATURES` from days before `cutoff` and a `bought` label for the horizon."""
    age_days = datediff(lit(cutoff.isoformat()), "day")
    decay = F.pow(0.5, age_days / _HALF_LIFE_DAYS)
    has_purchase = col("purchase_cnt") > 0

    def sum_history(value: Column) -> Column:
        return coalesce(F.sum(when(age_days > 0, value)), lit(0))

    # Smooth the rates with priors so that users with few events stay close to typical values.
    cart_rate = (sum_history(col("cart_cnt")) + 3) / (sum_history(col("view_cnt")) + 18)
    buying_rate = (sum_history(has_purchase.cast("int")) + 1) / (
        sum_history(lit(1)) + 4
    )
    return (
        user_days.groupBy("user_id")
        .agg(
            sum_history(col("purchase_cnt")).alias("past_purchases"),
            bool_or(has_purchase & age_days.between(1 - horizon_days, 0)).alias(
                "bought"
            ),
            log1p(sum_history(decay)).alias("activity"),
            log(F.min(when(age_days > 0, age_days))).alias("silence"),
            log(cart_rate).alias("cart_rate"),
            log(buying_rate).alias("buying_rate"),
            log1p(sum_history(when(has_purchase, decay))).alias("recent_buying"),
        )
        .dropna(subset="silence")
    )


def purchase_propensity(
    detail: DataFrame, cutoff: date, model_path: str, horizon_days: int = 14
) -> DataFrame:
    """Score users seen before `cutoff` on their propensity to purchase in the next `horizon_days`.

    Training shifts the cutoff back by one horizon so that labels do not leak from the holdout
    period. The model is saved as JSON at `model_path`, which must not exist yet.
    """
    with Scratch(detail.sparkSession, "propensity") as scratch:
        user_days = scratch.store(aggregate_user_days(detail))
        history = user_days.filter(col("day") < cutoff.isoformat())
        training = build_user_features(
            history, cutoff - timedelta(horizon_days), horizon_days
        )
        model = Classifier.fit(training, FEATURES, "bought")
        model.save(detail.sparkSession, model_path)
        scored = model.with_score(build_user_features(user_days, cutoff, horizon_days))
        scored = materialize(
            scored.select("user_id", "past_purchases", "bought", "score")
        )
    save_metrics(
        detail.sparkSession,
        model_path,
        cutoff,
        **vars(evaluate_scores(scored, "bought"))
    )
    return scored
