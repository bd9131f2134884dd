"""User spending reports: daily ranks, top spenders, repeat buyers and RFM scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lit, try_divide, unix_date

from eventmart.functions.events import STAGE_COUNTS, is_purchase
from eventmart.functions.money import from_cents, to_cents, purchase_cents
from eventmart.functions.rates import integer_divide
from eventmart.functions.times import date_of
from eventmart.operators.joins import join_on
from eventmart.operators.ordered import ladder
from eventmart.sources.scratch import materialize


def spending_rank(summary: DataFrame, day: str) -> DataFrame:
    """Rank the users active on `day` by spend. Ties share a rank and leave a gap, as in SQL `RANK`.

    A rank is one more than the number of users who spent more, so it is computed once per
    distinct amount and joined back, instead of sorting the whole day in a single task.
    """
    users = summary.filter(col("dt") == day).withColumn(
        "cents", to_cents("purchase_amt")
    )
    ranks = ladder(users, "cents", lit(1)).select(
        "cents", (col("weight_above") + 1).cast("int").alias("spending_rank")
    )
    return (
        join_on(users, ranks, ["cents"])
        .select("user_id", *STAGE_COUNTS, "purchase_amt", "spending_rank")
        .orderBy("spending_rank", "user_id")
    )


def get_top_spenders(summary: DataFrame, k: int = 1) -> DataFrame:
    """Return the top `k` user-days by spend, breaking ties by lowest user ID, then earliest day."""
    user_days = summary.select("user_id", "dt", "purchase_amt")
    return user_days.orderBy(desc("purchase_amt"), "user_id", "dt").limit(k)


def _aggregate_buyers(detail: DataFrame) -> DataFrame:
    """Return each buyer's purchase day count, first and last day, purchase count and total cents."""
    return (
        detail.filter(is_purchase() & col("event_ts").isNotNull())
        .groupBy("user_id", date_of().alias("day"))
        .agg(count("*").alias("purchases"), purchase_cents().alias("cents"))
        .groupBy("user_id")
        .agg(
            count("*").alias("purchase_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("purchases").alias("purchase_cnt"),
            F.sum("cents").alias("cents"),
        )
    )


def repeat_buyers(detail: DataFrame, min_days: int = 2) -> DataFrame:
    """Return users who purchased on at least `min_days` days, with spend and mean gap in days."""
    mean_gap = try_divide(datediff("last_day", "first_day"), col("purchase_days") - 1)
    return (
        _aggregate_buyers(detail)
        .filter(col("purchase_days") >= min_days)
        .withColumns({"purchase_amt": from_cents("cents"), "mean_gap_days": mean_gap})
        .drop("cents")
    )


def rfm_scores(detail: DataFrame, grades: int = 5) -> DataFrame:
    """Score each buyer from 1 to `grades` on recency, frequency and monetary value (RFM).

    A score is based on the share of buyers who rank strictly worse, so equal values get equal
    scores, which `ntile` would not guarantee.
    """
    # Negate each measure so that lower is better and `weight_above` counts worse-ranked buyers.
    measures = {
        "r_score": -unix_date("last_day").cast("long"),
        "f_score": -col("purchase_days"),
        "m_score": -col("cents"),
    }
    buyers = materialize(_aggregate_buyers(detail))
    buyer_cnt, latest_epoch_day = buyers.agg(
        count("*"), F.max(unix_date("last_day"))
    ).first()
    measure_values = buyers.withColumns(measures).unpivot(
        [], list(measures), "score", "value"
    )
    grade = 1 + integer_divide(col("weight_above") * grades, lit(max(buyer_cnt, 1)))
    score_lookup = materialize(
        ladder(measure_values, "value", lit(1), ["score"]).withColumn(
            "grade", grade.cast("int")
        )
    )
    for score_col, measure in measures.items():
        measure_scores = score_lookup.filter(col("score") == score_col).select(
            "value", col("grade").alias(score_col)
        )
        buyers = join_on(buyers.withColumn("value", measure), measure_scores, ["value"])
    return buyers.select(
        "user_id",
        (lit(latest_epoch_day) - unix_date("last_day"))
        .cast("int")
        .alias("recency_days"),
        col("purchase_days").cast("int").alias("frequency"),
        from_cents("cents").alias("monetary"),
        *measures,
    )
