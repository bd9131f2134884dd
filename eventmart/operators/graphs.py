"""Iterative graph algorithms on edge tables.

Each algorithm checkpoints its state to shared scratch storage between iterations. This truncates
the lineage, so losing an executor only requires recomputing the current iteration.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from eventmart.functions.rates import stabilize_double
from eventmart.operators.joins import join_on
from eventmart.session import session_settings
from eventmart.sources.scratch import Scratch

log = logging.getLogger(__name__)

# Approximate slice size used to spread a high-degree node's edges across tasks.
EDGES_PER_SLICE = 10_000

_STEPS_PER_JOB = 8
# One unit of work is one flow value propagated along one edge in one step.
_MIN_WORK_PER_TASK = 100_000
_MAX_WORK_PER_TASK = 5_000_000


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `node` to its component's `root`, given edges (`high`, `low`) with `high > low`.

    The root is the lowest id in the component and has no row of its own. Large-star and small-star
    steps alternate until every component is a star (Kiveris et al., "Connected Components in
    MapReduce and Beyond"), which takes a logarithmic number of iterations even for a long chain.
    """
    high = col("high")
    low = col("low")
    parent = col("parent")

    def get_parents(df: DataFrame) -> DataFrame:
        return df.groupBy("high").agg(F.min("low").alias("parent"))

    changed = True
    edges = scratch.store(edges.select("high", "low").distinct())
    while changed:
        large_star = join_on(
            edges, get_parents(edges).withColumnRenamed("high", "low"), ["low"], "left"
        )
        large_star = large_star.selectExpr(
            "high", "least(low, parent) AS low", "parent < low AS moved"
        )
        small_star = (
            join_on(large_star, get_parents(large_star), ["high"])
            .groupBy(when(low == parent, high).otherwise(low).alias("node"), "parent")
            .agg(bool_or(col("moved") | (low != parent)).alias("moved"))
            .toDF("high", "low", "moved")
        )
        checkpoint_df, metrics = scratch.store_measured(
            small_star, moved=count_if("moved")
        )
        edges = checkpoint_df.drop("moved")
        changed = metrics["moved"]
    return edges.toDF("node", "root")


def _slice_edges(edges: DataFrame, nodes: DataFrame, slice_edges: int) -> DataFrame:
    """Salt each node's outgoing edges into `slices` and add a zero-weight self-loop per node.

    The self-loop holds the node's `inflow` and `leak` (the fraction of its flow that leaves the
    graph), and each edge holds its target's slice count. Denormalizing these constants onto the
    edges reduces a propagation step to one join and one aggregation.
    """
    outgoing = edges.groupBy(col("source").alias("node"))
    outgoing = outgoing.agg(
        F.sum("weight").alias("kept"), ceil(count("*") / slice_edges).alias("slices")
    )
    nodes = nodes.join(outgoing, "node", "left").fillna({"kept": 0.0, "slices": 1})
    self_loops = nodes.selectExpr(
        "node AS source",
        "node AS target",
        "0D AS weight",
        "double(inflow) AS inflow",
        "1 - kept AS leak",
        "0L AS slice",
        "slices",
    )
    salted = join_on(edges, nodes.selectExpr("node AS source", "slices"), ["source"])
    salted = salted.withColumn("slice", pmod(xxhash64("target"), "slices")).drop(
        "slices"
    )
    salted = join_on(salted, nodes.selectExpr("node AS target", "slices"), ["target"])
    return self_loops.unionByName(salted, allowMissingColumns=True)


@contextmanager
def _cache_partitioned(graph: DataFrame, work: int) -> Iterator[DataFrame]:
    """Cache the sliced graph with a fixed partitioning so that each step shuffles only flows."""
    spark = graph.sparkSession
    num_partitions = max(
        min(
            math.ceil(work / _MIN_WORK_PER_TASK), spark.sparkContext.defaultParallelism
        ),
        math.ceil(work / _MAX_WORK_PER_TASK),
    )
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(max(num_partitions, 1)),
    }
    with session_settings(spark, conf_overrides):
        cached = graph.repartition("source", "slice").persist()
        try:
            yield cached
        finally:
            cached.unpersist()


def _propagate_flow(
    graph: DataFrame, flows: DataFrame, inflow_expr: str, *keys: str
) -> DataFrame:
    """Run `_STEPS_PER_JOB` steps and return each node's `flow`, prior flow (`before`) and `leak`.

    A node's flow is replicated to each of its slices. `keys` identify independent flows through
    the same graph.
    """
    replicate_exprs = (
        *keys,
        "node AS source",
        "flow",
        "explode(sequence(0L, slices - 1)) AS slice",
    )
    for _ in range(_STEPS_PER_JOB):
        messages = graph.join(
            flows.selectExpr(*replicate_exprs).hint("shuffle_hash"), ["source", "slice"]
        )
        flows = messages.groupBy(*keys, col("target").alias("node")).agg(
            expr(f"sum(weight * flow + coalesce({inflow_expr}, 0)) AS flow"),
            expr("sum(if(leak IS NULL, 0, flow)) AS before"),
            expr("sum(leak) AS leak"),
            expr("max(slices) AS slices"),
        )
    return flows


def solve_steady_state_flow(
    edges: DataFrame,
    inflow: DataFrame,
    scratch: Scratch,
    tolerance: float = 1e-7,
    slice_edges: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Solve `flow(node) = inflow(node) + sum(weight * flow(source))` over incoming edges.

    `edges` has columns (`source`, `target`, `weight`). A node's outgoing weights must sum to less
    than 1; the rest of its flow leaves the graph. `inflow` must list every `node`. Iteration stops
    when the largest relative change in a step is at most `tolerance`.
    """
    graph, totals = scratch.store_measured(
        _slice_edges(edges, inflow, slice_edges),
        edges=count("*"),
        inflow=F.sum("inflow"),
        leak=F.sum("leak"),
    )
    flows = graph.dropna(subset="inflow").selectExpr(
        "target AS node", "1D AS flow", "slices"
    )
    if not totals["inflow"]:
        return flows.select("node", lit(0.0).alias("flow"))

    metrics = {"change": math.inf, "outflow": totals["leak"]}
    with _cache_partitioned(graph, totals["edges"]) as graph:
        while metrics["change"] > tolerance:
            # At steady state, total outflow equals total inflow. Rescaling to enforce this removes
            # the slowest-converging component of the error.
            flows = flows.withColumn(
                "flow", col("flow") * (totals["inflow"] / metrics["outflow"])
            )
            flows, metrics = scratch.store_measured(
                _propagate_flow(graph, flows, "inflow"),
                change=expr(
                    "max(try_divide(abs(flow - before), greatest(flow, before)))"
                ),
                outflow=expr("sum(flow * leak)"),
            )
    return flows.select("node", "flow")


def expected_visits(
    edges: DataFrame, nodes: DataFrame, scratch: Scratch, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the expected number of `visits` to each `node` for a random walk from each `origin`.

    `nodes` must list every `node`. An edge's `weight` is its transition probability, and every walk
    must eventually terminate. Only reachable pairs are returned. All origins are propagated
    together until no value increases by more than `tolerance` in a step (relative, above 1).
    """
    graph, totals = scratch.store_measured(
        _slice_edges(edges, nodes.withColumn("inflow", lit(1)), EDGES_PER_SLICE),
        edges=count("*"),
        nodes=count("inflow"),
    )
    origins = graph.dropna(subset="inflow")
    flows = origins.selectExpr(
        "target AS origin", "target AS node", "1D AS flow", "slices"
    )
    metrics = {"added": totals["nodes"]}
    with _cache_partitioned(graph, totals["edges"] * totals["nodes"]) as graph:
        while metrics["added"] > tolerance:
            flows, metrics = scratch.store_measured(
                _propagate_flow(
                    graph, flows, "if(origin = target, inflow, 0)", "origin"
                ),
                added=expr("max((flow - before) / greatest(flow, 1))"),
            )
    return flows.selectExpr("origin", "node", "flow AS visits")


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, total_weight: float, sweep: int
) -> DataFrame:
    """Move eligible nodes to the neighbouring community with the highest modularity gain.

    `modularity` holds each node's contribution to modularity before the move, up to a constant.
    """
    node = col("node")
    label = col("label")
    is_current = col("own")
    degree, volume = col("degree"), col("volume")
    candidates = (
        join_on(edges, nodes.select(node.alias("target"), label), ["target"])
        .select(
            col("source").alias("node"),
            label,
            degree,
            "weight",
            lit(False).alias("own"),
        )
        .union(nodes.select(node, label, degree, lit(0.0), lit(True)))
        .groupBy("node", "label", "degree")
        .agg(F.sum("weight").alias("weight"), bool_or(is_current).alias("own"))
    )
    # Neighbours that move simultaneously would just swap labels. To avoid oscillation, the first
    # sweep only allows moves to higher-degree nodes, and each later sweep skips a different
    # pseudo-random quarter of the nodes.
    if sweep == 0:
        can_move = (volume > degree) | ((volume == degree) & (label < node))
    else:
        can_move = pmod(xxhash64(node, lit(sweep)), 4) > 0
    volume_without_node = volume - when(is_current, degree).otherwise(0)
    gain = stabilize_double(col("weight") - degree * volume_without_node / total_weight)
    contribution = when(
        is_current, (col("weight") - degree * volume / total_weight) / total_weight
    )
    return (
        join_on(
            candidates,
            nodes.groupBy("label").agg(F.sum(degree).alias("volume")),
            ["label"],
        )
        .filter(is_current | can_move)
        .groupBy("node", "degree")
        .agg(
            F.max(struct(gain, is_current, label)).alias("best"),
            F.sum(contribution).alias("modularity"),
        )
        .select(node, "best.label", degree, "modularity")
    )


def _relabel(df: DataFrame, node_col: str, nodes: DataFrame) -> DataFrame:
    """Replace each node id in `node_col` with its community label."""
    joined = join_on(df, nodes.select(col("node").alias(node_col), "label"), [node_col])
    return joined.withColumn(node_col, col("label")).drop("label")


def _optimize_modularity(
    edges: DataFrame,
    nodes: DataFrame,
    total_weight: float,
    min_gain: float,
    scratch: Scratch,
) -> tuple[DataFrame, float]:
    """Move nodes until a sweep gains less than `min_gain`; return the best labels and the gain."""
    assignments, scores = [], []
    while len(scores) < 2 or scores[-1] >= scores[-2] + min_gain:
        assignments.append(nodes)
        updated_nodes = _move_nodes(edges, nodes, total_weight, sweep=len(scores))
        nodes, metrics = scratch.store_measured(
            updated_nodes, modularity=stabilize_double(F.sum("modularity"))
        )
        scores.append(metrics["modularity"])
    log.info(
        "%d sweeps raised modularity by %.4f", len(scores), max(scores) - scores[0]
    )
    return assignments[scores.index(max(scores))], max(scores) - scores[0]


def modularity_communities(
    edges: DataFrame, scratch: Scratch, min_gain: float = 1e-3
) -> DataFrame:
    """Assign each `node` to a `community` using a parallel variant of the Louvain method.

    `edges` (`source`, `target`, `weight`) must include both directions. Nodes move between
    neighbouring communities, then each community is contracted into one node of a smaller graph.
    Both phases repeat while modularity improves by at least `min_gain`.
    """
    edges = scratch.store(edges)
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    degrees, metrics = scratch.store_measured(degrees, total=F.sum("degree"))
    total_weight = metrics["total"]
    membership = degrees.select("node", col("node").alias("community"))
    gain = math.inf if total_weight else -math.inf
    while gain >= min_gain:
        edges = scratch.store(
            join_on(edges, degrees.toDF("source", "degree"), ["source"])
        )
        singletons = degrees.withColumn("label", col("node"))
        nodes, gain = _optimize_modularity(
            edges, singletons, total_weight, min_gain, scratch
        )
        membership = scratch.store(_relabel(membership, "community", nodes))
        degrees = nodes.groupBy(col("label").alias("node")).agg(
            F.sum("degree").alias("degree")
        )
        edges = (
            _relabel(_relabel(edges, "source", nodes), "target", nodes)
            .filter(col("source") != col("target"))
            .groupBy("source", "target")
            .agg(F.sum("weight").alias("weight"))
        )
    return membership
