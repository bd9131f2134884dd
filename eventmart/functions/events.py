"""Predicates, aggregates and session classification for the three funnel stages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

# Event types in funnel order.
STAGES = ("view", "cart", "purchase")
STAGE_COUNTS = tuple(f"{stage}_cnt" for stage in STAGES)
STAGE_USERS = tuple(f"{stage}_users" for stage in STAGES)

# Session ids can be reused across accounts, so the session key includes the user id.
SESSION_KEY = ("user_id", "user_session")


def is_stage(stage: str) -> Column:
    return col("event_type") == stage


def is_view() -> Column:
    return is_stage("view")


def is_cart() -> Column:
    return is_stage("cart")


def is_purchase() -> Column:
    return is_stage("purchase")


def has_session() -> Column:
    """Return true where the session id is neither null nor empty."""
    return col("user_session") != ""


def stage_index() -> Column:
    """Return 0 for a view, 1 for a cart and 2 for a purchase."""
    return when(is_view(), 0).when(is_cart(), 1).when(is_purchase(), 2)


def stage_counts() -> list[Column]:
    """Return the `view_cnt`, `cart_cnt` and `purchase_cnt` aggregates over events."""
    return [
        count_if(is_stage(stage)).alias(name)
        for stage, name in zip(STAGES, STAGE_COUNTS)
    ]


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in col_names]


def stage_users() -> list[Column]:
    """Aggregate per-user stage counts into `view_users`, `cart_users` and `purchase_users`.

    With one row per user, conditional counts replace three distinct counts, which Spark
    would compute by tripling the events before the shuffle.
    """
    return [
        count_if(col(c) > 0).alias(name) for c, name in zip(STAGE_COUNTS, STAGE_USERS)
    ]


def session_type() -> Column:
    """Classify a session by its stage counts, ignoring event order."""
    has_view, has_cart, has_purchase = (col(name) > 0 for name in STAGE_COUNTS)
    return (
        when(has_view & has_cart & has_purchase, "full_path")
        .when(has_cart & ~has_purchase, "cart_abandon")
        .otherwise("browse_only")
    )
