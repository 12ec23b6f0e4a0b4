import random

import numpy as np
import pytest

from clicktide.operators.graphs import (
    STEPS_PER_PASS,
    assign_components,
    compute_shortest_hops,
    page_rank,
)
from clicktide.session import materialize
from tests.support import collect_sorted_rows

MEMBERSHIPS_SCHEMA = "member bigint, link string"


def find_nearest_sources(memberships, sources):
    """Return ``{member: (nearest source, hops)}`` using breadth-first search."""
    visited = {source: (source, 0) for source in sources}
    for hops in range(1, len(memberships)):
        reached_links = sorted(
            (visited[member][0], link)
            for member, link in memberships
            if member in visited
        )
        previous_count = len(visited)
        for source, link in reached_links:
            for member in (
                member for member, other_link in memberships if other_link == link
            ):
                visited.setdefault(member, (source, hops))
        if len(visited) == previous_count:
            break
    return visited


def test_connected_components_handle_long_chains_and_high_degree_links(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-1000, 1000), 60)
    memberships = [
        (member, f"c{index + offset}")
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(member, "gateway") for member in range(2000, 2040)] + [
        (9000, "alone")
    ]
    memberships += [
        (rng.randrange(3000, 3040), f"r{rng.randrange(40)}") for _ in range(50)
    ]

    expected = {}
    for member in sorted({member for member, _ in memberships}):
        if member not in expected:
            expected |= dict.fromkeys(
                find_nearest_sources(memberships, [member]), member
            )
    components_df = assign_components(
        spark.createDataFrame(memberships, MEMBERSHIPS_SCHEMA)
    )
    assert collect_sorted_rows(components_df, "member", "link", "group") == sorted(
        (member, link, expected[member]) for member, link in memberships
    )


def test_shortest_hops_breaks_ties_by_smallest_source(spark):
    rng = random.Random(4)
    memberships = [(rng.randrange(60), f"r{rng.randrange(45)}") for _ in range(110)]
    sources = [40, 7, 7, 23, 999]
    hops_df = compute_shortest_hops(
        spark.createDataFrame([(source,) for source in sources], "member bigint"),
        spark.createDataFrame(memberships, MEMBERSHIPS_SCHEMA),
    )
    expected = find_nearest_sources(memberships, sources)
    assert max(hops for _, hops in expected.values()) > 2
    assert collect_sorted_rows(hops_df) == sorted(
        (member, *nearest) for member, nearest in expected.items()
    )


def test_shortest_hops_prunes_visited_links_on_long_chain(spark, monkeypatch):
    link_counts = []

    def materialize_and_count(df, path):
        materialized_df = materialize(df, path)
        if "link" in materialized_df.columns:
            link_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("clicktide.operators.graphs.materialize", materialize_and_count)
    chain = [(link + offset, f"c{link}") for link in range(16) for offset in (0, 1)]
    source_df = spark.createDataFrame([(0,)], "member bigint")
    hops_df = compute_shortest_hops(
        source_df, spark.createDataFrame(chain, MEMBERSHIPS_SCHEMA)
    )
    assert collect_sorted_rows(hops_df) == [(member, 0, member) for member in range(17)]
    assert link_counts == [32, 27, 21, 15, 9, 3]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_page_rank_is_within_tolerance_of_exact_solution(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "clicktide.operators.graphs.MAX_BROADCAST_NODES", broadcast_limit
    )
    rng, num_nodes = random.Random(6), 40
    weights = {
        (rng.randrange(30), rng.choice([0, rng.randrange(36)])): rng.randint(1, 5)
        for _ in range(150)
    }
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[target, source] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    exact_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = page_rank(
        spark.range(num_nodes).toDF("node"),
        spark.createDataFrame(edges, "source bigint, target bigint, weight bigint"),
    )
    np.testing.assert_allclose(
        [score for _, score in collect_sorted_rows(scores_df)], exact_scores, rtol=0.001
    )


def test_page_rank_does_not_reshuffle_large_graph_edges_per_iteration(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df, path=None):
        if path and path.endswith("/1"):
            df.explain()
        return materialize(df, path)

    monkeypatch.setattr("clicktide.operators.graphs.MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(
        "clicktide.operators.graphs.materialize", explain_and_materialize
    )
    nodes_df = spark.range(30).toDF("node")
    page_rank(
        nodes_df,
        nodes_df.selectExpr("node AS source", "node DIV 2 AS target", "1 AS weight"),
    )
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == STEPS_PER_PASS
    # One shuffle co-partitions the stored scores with the edges; each iteration shuffles its sums.
    assert plan.count("ENSURE_REQUIREMENTS") == 1 + STEPS_PER_PASS
