"""Check that skew-tolerant operators return the same results as their single-task equivalents."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import collect_list, lit, sort_array

from eventmart import schemas
from eventmart.operators import graphs
from eventmart.operators.joins import join_on
from eventmart.operators.pairs import tiled_pairs
from eventmart.session import session_settings
from eventmart.sources.frames import create_local_dataframe
from eventmart.sources.scratch import Scratch
from tests.compare import assert_same_rows
from tests.rows import get_physical_plan


def numbers(spark, column_names: str, rows):
    return create_local_dataframe(
        spark,
        rows,
        schemas.columns(**dict.fromkeys(column_names.split(), schemas.BIGINT)),
    )


@pytest.mark.parametrize(
    "how, expected",
    [
        ("inner", [(None, 10, 30)]),
        ("left", [(None, 10, 30), (1, 20, None)]),
        ("right", [(None, 10, 30), (2, None, 40)]),
        ("full", [(None, 10, 30), (1, 20, None), (2, None, 40)]),
        ("semi", [(None, 10)]),
        ("anti", [(1, 20)]),
    ],
)
def test_joins_are_null_safe(spark, how, expected):
    left_df = numbers(spark, "key a", [(None, 10), (1, 20)])
    right_df = numbers(spark, "key b", [(None, 30), (2, 40)])
    assert_same_rows(join_on(left_df, right_df, ["key"], how).collect(), expected)


def test_join_with_own_aggregate_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "rand(1)"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join_on(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_tiled_pairs_returns_each_pair_once(spark):
    members_df = numbers(
        spark, "size member", [(n, member) for n in (1, 3, 23) for member in range(n)]
    )
    pairs_df = tiled_pairs(members_df, ["size"], "member", "size", tile=4)
    expected = [
        (size, *pair) for size in (3, 23) for pair in combinations(range(size), 2)
    ]
    assert_same_rows(pairs_df.collect(), expected)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(120), 120)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)]
    edges += [(999, n) for n in range(500, 600)]
    with Scratch(spark, "test") as scratch:
        roots = graphs.connected_components(
            numbers(spark, "high low", edges), scratch
        ).collect()
    expected = [(n, 0) for n in range(1, 120)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_same_rows(roots, expected)


def test_community_detection_separates_bridged_cliques(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20, 30)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (5, 10),
        (15, 20),
    ]
    edges_df = numbers(spark, "source target", pairs + [pair[::-1] for pair in pairs])
    with Scratch(spark, "test") as scratch:
        members_df = graphs.modularity_communities(
            edges_df.withColumn("weight", lit(1.0)), scratch
        )
        communities = (
            members_df.groupBy("community")
            .agg(sort_array(collect_list("node")))
            .collect()
        )
    assert sorted(nodes for _, nodes in communities) == list(map(list, cliques))


def test_splitting_hub_edges_preserves_steady_state_flow(spark):
    spokes = [(0, node) for node in range(1, 101)]
    edges_df = numbers(
        spark, "source target", spokes + [spoke[::-1] for spoke in spokes]
    )
    edges_df = edges_df.selectExpr("*", "if(source = 0, 0.005D, 0.5D) AS weight")
    inflow_df = spark.range(101).selectExpr("id AS node", "1 AS inflow")
    with Scratch(spark, "test") as scratch:
        flows = dict(
            graphs.solve_steady_state_flow(
                edges_df, inflow_df, scratch, slice_edges=7
            ).collect()
        )
    # The expected values solve hub = 1 + 100 * spoke / 2 and spoke = 1 + hub / 200.
    assert flows == pytest.approx({0: 68} | dict.fromkeys(range(1, 101), 1.34))
