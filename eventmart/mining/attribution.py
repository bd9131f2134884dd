"""Markov chain attribution of purchases to browsed categories, based on removal effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, when

from eventmart.functions.events import SESSION_KEY, has_session, is_purchase
from eventmart.mining.browsing import view_steps
from eventmart.operators.graphs import expected_visits
from eventmart.operators.joins import join_on
from eventmart.sources.scratch import Scratch, materialize


def _reach_and_conversion_probabilities(
    chain: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the probabilities of reaching each `category_id` and of converting from it.

    Summing over walks gives exactly zero when no walk leads to a purchase.
    """
    edges = chain.selectExpr("source", "target", "chance AS weight").dropna()
    visits = expected_visits(
        edges, chain.selectExpr("source AS node").dropna().distinct(), scratch
    )
    initial_probs = chain.filter("source IS NULL").selectExpr(
        "target AS origin", "chance AS opening"
    )
    purchase_probs = chain.filter("bought").selectExpr(
        "source AS node", "chance AS buying"
    )
    # Expected visits to a category = P(reaching it) * expected visits when starting from it.
    reach_prob = expr(
        "sum(opening * visits) / sum(if(origin = node, visits, 0)) AS reach_chance"
    )
    conversion_prob = expr("coalesce(sum(visits * buying), 0D) AS buy_chance")
    by_node = visits.join(initial_probs, "origin", "left").groupBy(
        col("node").alias("category_id")
    )
    by_origin = visits.join(purchase_probs, "node", "left").groupBy(
        col("origin").alias("category_id")
    )
    return by_node.agg(reach_prob).join(by_origin.agg(conversion_prob), "category_id")


def category_attribution(detail: DataFrame) -> DataFrame:
    """Compute the session count, conversion probability and removal effect per viewed category.

    Each session is a path from a start state, through its viewed categories, to `bought` or
    `left`. The removal effect is the fraction of conversions lost if entering the category ended
    the path. The lost paths are those that reach the category and then convert, so solving the
    chain once gives the effect for every category.
    """
    source, target = col("source"), col("target")
    converted = (
        detail.filter(is_purchase() & has_session()).select(*SESSION_KEY).distinct()
    )
    with Scratch(detail.sparkSession, "attribution") as scratch:
        steps = scratch.store(view_steps(detail, "category_id"))
        non_terminal = steps.filter(target.isNotNull())
        terminal = steps.filter(target.isNull())
        outcomes = terminal.join(
            converted.withColumn("bought", lit(True)), list(SESSION_KEY), "left"
        )
        counts, path_counts = scratch.store_measured(
            outcomes.unionByName(non_terminal, allowMissingColumns=True)
            .groupBy(source, target, "bought")
            .count(),
            all=F.sum(when(source.isNull(), col("count"))),
            buying=F.sum(when(col("bought"), col("count"))),
        )
        outgoing = counts.groupBy("source").agg(F.sum("count").alias("leaving"))
        chain = join_on(counts, outgoing, ["source"]).withColumn(
            "chance", expr("count / leaving")
        )
        session_cnt = count_distinct(*SESSION_KEY).alias("session_cnt")
        categories = non_terminal.groupBy(target.alias("category_id")).agg(session_cnt)
        probs = _reach_and_conversion_probabilities(
            scratch.store(chain), scratch
        ).fillna(0.0, "reach_chance")

        # The chain is fitted to these paths, so its overall conversion rate is the observed rate.
        conversion_rate = (
            path_counts["buying"] and path_counts["buying"] / path_counts["all"]
        )
        removal_effect = col("reach_chance") * col("buy_chance") / lit(conversion_rate)
        return materialize(
            categories.join(probs, "category_id").select(
                "category_id",
                "session_cnt",
                "buy_chance",
                removal_effect.alias("removal_effect"),
            )
        )
