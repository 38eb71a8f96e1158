"""Tests for graph operators on chains and cycles too long for a fixed number of joins."""

from unittest.mock import patch

from dimhistory.operators import hierarchy, identity
from dimhistory.runtime import end_pass, create_small_dataframe
from tests.support import bag


def test_connected_components_converges_in_few_iterations_on_long_chains(spark):
    edges_df = (
        spark.range(3000).where("id != 999").selectExpr("id AS old", "id + 1 AS new")
    )
    with patch.object(identity, "end_pass", wraps=end_pass) as end_pass_spy:
        labels_df = identity.connected_components(edges_df)
    components_df = labels_df.groupBy("component").agg({"node": "min", "*": "count"})
    assert bag(components_df.select("min(node)", "count(1)")) == bag(
        [(0, 1000), (1000, 2001)]
    )
    assert end_pass_spy.call_count <= 16


def test_final_labeler_input_stays_within_edge_limit(spark):
    def assign_constant_label(edges_df):
        assert 0 < edges_df.count() <= 100
        return edges_df.selectExpr("node", "-1L AS component").distinct()

    chain_df = spark.range(200).selectExpr("id AS old", "id + 1 AS new")
    labels_df = identity.connected_components(
        chain_df, identity.FinalLabeler(100, assign_constant_label)
    )
    assert bag(labels_df) == bag((node, -1) for node in range(201))


def test_roll_up_handles_deep_chain_and_long_cycle_with_tail(spark):
    chain = [(node, node + 1, 1) for node in range(150)]
    cycle = [(1000 + i, 1000 + (i + 1) % 64, 1) for i in range(64)]
    tail = [(2000, 2001, 5), (2001, 1010, 0)]
    nodes_df = create_small_dataframe(
        spark, chain + cycle + tail, "node long, parent long, weight long"
    )
    assert bag(hierarchy.roll_up(nodes_df)) == bag(
        [(node, 149, 149 - node, 1, node + 1) for node, _, _ in chain]
        + [(node, None, None, 1, 69) for node, _, _ in cycle]
        + [(2000, None, None, 5, 5), (2001, None, None, 0, 5)]
    )


def test_roll_up_aggregates_disjoint_cycles_separately(spark):
    cycles = [
        (start + i, start + (i + 1) % 8, start) for start in (10, 20) for i in range(8)
    ]
    totals_df = hierarchy.roll_up(
        create_small_dataframe(spark, cycles, "node long, parent long, weight long")
    )
    assert bag(totals_df.select("node", "total")) == bag(
        [(node, 8 * weight) for node, _, weight in cycles]
    )
