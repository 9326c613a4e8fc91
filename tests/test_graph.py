"""Test the graph algorithms and their queries against dense linear algebra reference results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest import mock

import numpy as np
import pytest

from playlytics.analytics.queries import page_upgrade_probability
from playlytics.graph import communities, markov
from playlytics.graph.communities import modularity_communities
from playlytics.graph.components import connected_components
from playlytics.graph.markov import reach_probabilities
from playlytics.models.queries import artist_communities, song_pagerank
from playlytics.operators import skew
from playlytics.sources.literals import literal_rows
from tests.support import (
    LOW_SKEW_THRESHOLD_CONF,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
)


def test_connected_components_span_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(300), 300)
    hub_edges = [(999, spoke) for spoke in range(500, 900)]
    edges = [*pairwise(chain), *hub_edges, (1000, 1000), (999, 500)]
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(500, 900), 999], 500)
    expected |= {1000: 1000, 1001: 1001}
    components_df = connected_components(
        literal_rows(spark, zip(expected), "node int"),
        literal_rows(spark, edges, "source int, target int"),
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())


@pytest.mark.parametrize(
    ("dataset", "broadcast_rows"), [("usual", 0), ("hostile", 10**6)]
)
def test_pagerank_matches_power_iteration(
    spark, request, monkeypatch, dataset, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    data_dir = request.getfixturevalue(dataset)
    songs_sql = "SELECT DISTINCT artist, song FROM (SELECT sessionId, ts, artist, song "
    songs_sql += "FROM stage_listens) WHERE COLUMNS(*) IS NOT NULL"
    song_index = {
        song: i
        for i, song in enumerate(collect_sorted_rows(run_sql(data_dir, songs_sql)))
    }
    weights = np.zeros((len(song_index), len(song_index)))
    for transition in collect_sorted_rows(
        run_sql(data_dir, "SELECT * FROM song_changes")
    ):
        weights[song_index[transition[:2]], song_index[transition[2:4]]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    weights /= weights.sum(axis=1, keepdims=True)
    scores = np.full(len(song_index), 1 / len(song_index))
    for _ in range(20):
        scores = 0.15 / len(song_index) + 0.85 * scores @ weights

    actual = collect_sorted_rows(
        song_pagerank(spark, data_dir), "artist", "song", "score"
    )
    assert [row[:2] for row in actual] == list(song_index)
    assert [row[2] for row in actual] == pytest.approx(scores, rel=1e-10)


def test_cliques_become_communities_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    node_pairs = [
        *combinations("abcd", 2),
        *combinations("wxyz", 2),
        ("d", "w"),
        ("m", "n"),
    ]
    edges = [(*endpoints, 2) for pair in node_pairs for endpoints in (pair, pair[::-1])]
    edges_df = literal_rows(spark, edges, "source string, target string, weight long")
    actual = collect_sorted_rows(modularity_communities(edges_df), "node", "community")
    assert "".join(community for _, community in actual) == "aaaammwwww"


def test_community_merging_partitions_ring_into_long_arcs(spark):
    ring_edges = [
        (node, (node + step) % 60, 1) for node in range(60) for step in (1, -1)
    ]
    edges_df = literal_rows(spark, ring_edges, "source int, target int, weight long")
    labels = [
        label
        for _, label in collect_sorted_rows(
            modularity_communities(edges_df), "node", "community"
        )
    ]
    assert (
        4
        < len(set(labels))
        == sum(a != b for a, b in pairwise([*labels, labels[0]]))
        <= 12
    )


def test_move_scoring_uses_skew_join_for_hub_without_forcing_it(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    nodes_df = spark.range(20_000).selectExpr(
        "id AS node", "id AS community", "id AS dice", "1e-4 AS mass"
    )
    edges_df = nodes_df.selectExpr(
        "if(node % 4 = 0, node, 0) AS source", "node AS target", "1e-4 AS weight"
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        scored_df = communities._score_moves(nodes_df, 20_000, edges_df)
        scored_df.collect()
    assert "Join(skew=true) [node#" in get_physical_plan(scored_df)


@pytest.mark.parametrize(
    ("dataset", "least"), [("usual", 0.38), ("large", 0.38), ("hostile", 0.1)]
)
def test_artist_communities_are_connected_and_meet_min_modularity(
    spark, request, dataset, least
):
    data_dir = request.getfixturevalue(dataset)
    edges = collect_sorted_rows(run_sql(data_dir, "SELECT * FROM artist_links"))
    actual = collect_sorted_rows(
        artist_communities(spark, data_dir), "artist", "strength", "community"
    )
    community = {artist: label for artist, _, label in actual}
    strength = Counter()
    volume = Counter()
    intra_neighbors = defaultdict(set)
    intra_weight = 0
    for artist, neighbor, weight in edges:
        strength[artist] += weight
        volume[community[artist]] += weight
        if community[artist] == community[neighbor]:
            intra_neighbors[artist].add(neighbor)
            intra_weight += weight

    assert [row[:2] for row in actual] == sorted(strength.items())
    for label in volume:
        visited = {label}
        while (
            frontier := set().union(*(intra_neighbors[artist] for artist in visited))
            - visited
        ):
            visited |= frontier
        assert visited == {artist for artist in community if community[artist] == label}
        assert label == min(visited)
    total = volume.total()
    assert (
        intra_weight / total - sum((vol / total) ** 2 for vol in volume.values())
        >= least
    )


def test_reach_probabilities_match_analytic_solution(spark):
    transitions = [
        ("a", "b", 1),
        ("a", "c", 1),
        ("a", None, 2),
        ("b", "a", 1),
        ("b", "goal", 9),
    ]
    transitions += [("c", "c", 5), ("c", None, 1), ("goal", "a", 3)]
    transitions_df = literal_rows(
        spark, transitions, "state string, successor string, count long"
    )
    assert collect_sorted_rows(reach_probabilities(transitions_df, "goal")) == [
        ("a", 4, pytest.approx(3 / 13, rel=1e-12)),
        ("b", 10, pytest.approx(12 / 13, rel=1e-12)),
        ("c", 6, 0.0),
        ("goal", 3, 1.0),
    ]
    unreachable_df = reach_probabilities(transitions_df, "nowhere")
    assert collect_sorted_rows(unreachable_df, "probability") == [(0.0,)] * 4


def test_reach_probabilities_converge_quickly_on_self_loop_path_and_star(
    spark, monkeypatch
):
    path = [None, *map(str, range(1, 2000)), "goal"]
    spokes = [f"spoke {i}" for i in range(1000)]
    counts = {-1: 1, 0: 10**6, 1: 1}
    transitions = [
        (path[i], path[i + step], counts[step])
        for i in range(1, 2000)
        for step in counts
    ]
    transitions += [
        edge for spoke in spokes for edge in (("hub", spoke, 9), (spoke, "hub", 9))
    ]
    transitions += [("hub", "goal", 1), ("hub", None, 3), ("goal", None, 1)]
    monkeypatch.setattr(
        markov, "_advance", advance_spy := mock.Mock(wraps=markov._advance)
    )
    transitions_df = literal_rows(
        spark, transitions, "state string, successor string, count long"
    )
    actual = dict(
        collect_sorted_rows(
            reach_probabilities(transitions_df, "goal"), "state", "probability"
        )
    )
    expected = {path[i]: i / 2000 for i in range(1, 2001)}
    expected |= dict.fromkeys(["hub", *spokes], 0.25)
    assert actual == pytest.approx(expected, rel=1e-9)
    assert advance_spy.call_count < 20


def test_reach_probabilities_converge_quickly_on_slowly_absorbing_random_chain(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    counts = np.zeros((2000, 2002), np.int64)
    for state, row in enumerate(counts):
        row[rng.choice(2000, 3)] = 1000
        row[[state, rng.choice([2000, 2001])]] = 10**6, 1
    transition_probs = counts / counts.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(2000) - transition_probs[:, :2000], transition_probs[:, 2000]
    )
    state_names = [*(f"{state:04}" for state in range(2000)), "goal", None]
    transitions = [
        (state_names[a], state_names[b], counts[a, b]) for a, b in np.argwhere(counts)
    ]
    monkeypatch.setattr(
        markov, "_advance", advance_spy := mock.Mock(wraps=markov._advance)
    )
    transitions_df = literal_rows(
        spark, transitions, "state string, successor string, count long"
    )
    actual = collect_sorted_rows(reach_probabilities(transitions_df, "goal"))
    assert [probability for *_, probability in actual] == pytest.approx(
        expected, rel=1e-9
    )
    assert advance_spy.call_count < 30


@pytest.mark.parametrize("dataset", ["usual", "hostile"])
def test_upgrade_probability_is_weighted_mean_over_successor_pages(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    actual = collect_sorted_rows(
        page_upgrade_probability(spark, data_dir), "page", "page_views", "probability"
    )
    probability_by_page = {page: probability for page, _, probability in actual}
    view_counts, weighted_means = Counter(), Counter()
    transitions = run_sql(
        data_dir, "SELECT * FROM page_transitions WHERE from_page IS NOT NULL"
    )
    for page, successor, transition_count, share in collect_sorted_rows(transitions):
        view_counts[page] += transition_count
        weighted_means[page] += share * probability_by_page.get(successor, 0)
    assert [row[:2] for row in actual] == sorted(view_counts.items())
    assert probability_by_page == pytest.approx(
        dict(weighted_means) | {"Upgraded": 1}, rel=1e-12
    )
