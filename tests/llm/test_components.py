import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimhistory.llm.components import label_code_components, find_min_reachable_nodes
from tests.support import bag

NODE_ID_STRATEGY = st.one_of(
    st.integers(-12, 12), st.sampled_from([-(2**63), 2**63 - 1])
)


@settings(max_examples=200, deadline=None)
@given(edges=st.lists(st.tuples(NODE_ID_STRATEGY, NODE_ID_STRATEGY), max_size=30))
def test_labels_each_node_with_min_reachable_node(edges):
    expected = {node: node for edge in edges for node in edge}
    for src, dst in edges * len(edges):
        expected[src] = expected[dst] = min(expected[src], expected[dst])
    nodes, labels = find_min_reachable_nodes(np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes.tolist(), labels.tolist(), strict=True)) == expected


@pytest.mark.parametrize("edges_per_task", [0, 40, 1000])
def test_components_are_independent_of_contraction_threshold(spark, edges_per_task):
    edges_df = (
        spark.range(60).where("id != 19").selectExpr("id AS code", "id + 1 AS other")
    )
    labels_df = label_code_components(edges_df, edges_per_task)
    component_stats_df = labels_df.groupBy("component").agg(
        {"node": "min", "*": "count"}
    )
    assert bag(component_stats_df.select("min(node)", "count(1)")) == bag(
        [(0, 20), (20, 41)]
    )
