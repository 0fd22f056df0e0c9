"""Compare the graph jobs with small sequential reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, explode, sequence

from chatmere.graphs.audiences import (
    AUDIENCE_OVERLAP_SQL,
    channel_communities,
    estimate_audience_similarity,
)
from chatmere.graphs.mentions import mention_influence
from chatmere.operators import overlap
from chatmere.operators.communities import find_communities
from chatmere.operators.components import connected_components
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.sources.datasets import Datasets
from tests import by_hand
from tests.comparing import assert_same_rows, connect_duckdb
from tests.made_up import read_rows

Edges = dict[tuple, int]


def symmetrize_edges(edges: Edges) -> Edges:
    return edges | {(b, a): weight for (a, b), weight in edges.items()}


def modularity(edges: Edges, community: dict) -> float:
    total_weight = sum(edges.values())
    volumes = Counter()
    for (node, _), weight in edges.items():
        volumes[community[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if community[a] == community[b]
    )
    return (
        internal_weight / total_weight
        - sum(volume**2 for volume in volumes.values()) / total_weight**2
    )


def sequential_louvain(edges: Edges) -> dict:
    """Move nodes one at a time to maximize modularity gain, then aggregate communities and recurse."""
    neighbours = defaultdict(dict)
    total_weight = sum(edges.values())
    for (a, b), weight in edges.items():
        neighbours[a][b] = weight
    community = {node: node for node in neighbours}
    volume = {node: sum(weights.values()) for node, weights in neighbours.items()}
    converged = False
    while not converged:
        converged = True
        for node, weights in sorted(neighbours.items()):
            current_label, strength, community_weights = (
                community[node],
                sum(weights.values()),
                Counter(),
            )
            for neighbour, weight in weights.items():
                community_weights[community[neighbour]] += weight * (neighbour != node)
            volume[current_label] -= strength
            community[node] = max(
                [current_label, *community_weights],
                key=lambda c: community_weights[c] * total_weight
                - strength * volume[c],
            )
            volume[community[node]] += strength
            converged &= community[node] == current_label
    if len(set(community.values())) == len(community):
        return community
    aggregated_edges = Counter()
    for (a, b), weight in edges.items():
        aggregated_edges[community[a], community[b]] += weight
    parent_community = sequential_louvain(aggregated_edges)
    return {node: parent_community[label] for node, label in community.items()}


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *[(9, leaf) for leaf in range(1, 60)],
        (77, 77),
        (80, 81),
        (81, 80),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )
    expected = (
        dict.fromkeys(chain, 100) | dict.fromkeys(range(1, 60), 1) | {80: 80, 81: 80}
    )
    assert_same_rows(components_df, list(expected.items()))


def test_influence_matches_twenty_reference_pagerank_iterations(spark, any_dir):
    accounts = {
        row["login"]: row["user_id"] for row in read_rows(any_dir, "user_accounts")
    }
    edges = Counter(
        (row[CHATTER_ID_COL], accounts[login.lower()])
        for row in by_hand.deduplicate_messages(read_rows(any_dir, "chat_records"))
        for login in re.findall(r"@(\w+)", row["message_text"] or "", re.ASCII)
        if row[CHATTER_ID_COL]
        and accounts.get(login.lower()) not in (None, row[CHATTER_ID_COL])
    )
    in_degree, out_degree = (
        Counter(edge[endpoint] for edge in edges.elements()) for endpoint in (1, 0)
    )
    nodes = in_degree | out_degree
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in edges.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_degree[source]
        scores = next_scores
    expected = [
        (node, in_degree[node], out_degree[node], score)
        for node, score in scores.items()
    ]
    assert_same_rows(mention_influence(spark, any_dir), expected)


def test_channel_communities_modularity_is_comparable_to_sequential_louvain(
    spark, any_dir
):
    edges = symmetrize_edges(
        {
            row[:2]: row[2]
            for row in connect_duckdb(any_dir).sql(AUDIENCE_OVERLAP_SQL).fetchall()
        }
    )
    rows = channel_communities(spark, any_dir).collect()
    community = {row[CHANNEL_ID_COL]: row.community_id for row in rows}

    assert len(rows) == len({node for node, _ in edges})
    assert (
        modularity(edges, community)
        >= modularity(edges, sequential_louvain(edges)) - 0.01
    )
    for row in rows:
        members = [
            node for node, label in community.items() if label == row.community_id
        ]
        assert (row.community_id, row.community_size) == (min(members), len(members))
        assert row.strength == sum(
            weight for (node, _), weight in edges.items() if node == row[CHANNEL_ID_COL]
        )
        assert row.modularity == pytest.approx(modularity(edges, community))


def test_communities_converge_when_simultaneous_moves_conflict(spark):
    ring = [(n, (n + 1) % 24) for n in range(24)]
    bipartite = [(a, b) for a in range(100, 104) for b in range(110, 114)]
    edges = symmetrize_edges(dict.fromkeys([*ring, *bipartite, (200, 201)], 1))
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in edges], "src int, dst int, weight long"
    )
    community = {
        row.node: row.community for row in find_communities(edges_df).collect()
    }

    assert (
        modularity(edges, community)
        >= modularity(edges, sequential_louvain(edges)) - 0.02
    )
    assert all(
        a // 100 == b // 100
        for a, b in combinations(community, 2)
        if community[a] == community[b]
    )


def test_audience_similarity_is_exact_when_audiences_fit_in_sketch(spark, any_dir):
    audiences = defaultdict(set)
    for row in read_rows(any_dir, "chat_records"):
        if row[CHANNEL_ID_COL] and row[CHATTER_ID_COL]:
            audiences[row[CHANNEL_ID_COL]].add(row[CHATTER_ID_COL])
    similarities = [
        (a, b, len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
    ]
    actual_df = estimate_audience_similarity(
        Datasets(spark, any_dir).read("chat_records")
    )
    assert_same_rows(actual_df, [pair for pair in similarities if pair[2] >= 0.075])


def test_audience_similarity_is_within_tolerance_for_large_audiences(spark):
    id_ranges = {
        "a": (0, 60_000),
        "b": (20_000, 80_000),
        "c": (0, 6_500),
        "d": (78_000, 120_000),
    }
    chat_df = spark.createDataFrame(
        [(c, *bounds) for c, bounds in id_ranges.items()],
        [CHANNEL_ID_COL, "low", "high"],
    ).select(
        CHANNEL_ID_COL,
        explode(sequence("low", col("high") - 1).cast("array<string>")).alias(
            CHATTER_ID_COL
        ),
    )
    actual = {
        (a, b): estimate
        for a, b, estimate in estimate_audience_similarity(chat_df).collect()
    }
    assert actual == pytest.approx(
        {("a", "b"): 0.5, ("a", "c"): 6_500 / 60_000}, abs=0.03
    )


def test_channels_sharing_only_three_bots_produce_no_candidate_pairs(
    spark, monkeypatch
):
    chatters_expr = (
        "array_union(sequence(100 * id, 100 * id + 26), array(-1L, -2L, -3L))"
    )
    chat_df = spark.range(1000).selectExpr(
        f"string(id) AS {CHANNEL_ID_COL}",
        f"explode({chatters_expr}::array<string>) AS {CHATTER_ID_COL}",
    )
    candidate_counts = []
    original_join = overlap._with_larger_sets

    def join_spy(*args):
        candidate_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(overlap, "_with_larger_sets", join_spy)
    assert estimate_audience_similarity(chat_df).isEmpty() and candidate_counts == [0]
