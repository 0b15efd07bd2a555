"""Importance in a weighted network against the solution of its linear equations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimcraft.operators import graph
from dimcraft.plans import graph as plans
from dimcraft.sources.raw import read_raw


def solved(nodes: list[int], links: list[tuple[int, int, float]], damping: float = 0.85) -> dict[int, float]:
    at = {n: i for i, n in enumerate(nodes)}
    weight = np.zeros((len(nodes), len(nodes)))
    for a, b, w in links:
        if a != b:
            weight[at[b], at[a]] += w
            weight[at[a], at[b]] += w
    total = weight.sum(axis=0)
    share = np.where(total > 0, weight / np.where(total > 0, total, 1), 1 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damping * share, np.full(len(nodes), 1 - damping))))


def test_importance_follows_weights(spark):
    # A chain with one strong link given twice and in both directions, a loop, a link without weight, and two nodes alone.
    links = [(1, 2, 5.0), (2, 1, 5.0), (2, 3, 1.0), (3, 4, 1.0), (4, 4, 9.0), (5, 1, 0.0)]
    nodes = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 5, 6, 6, None)], "node long")
    got = dict(graph.importance(nodes, spark.createDataFrame(links, "src long, dst long, weight double"), tolerance=1e-9).collect())
    assert got == pytest.approx(solved([1, 2, 3, 4, 5, 6], links), abs=1e-7)
    assert sum(got.values()) == pytest.approx(6)


def test_importance_of_nothing_is_empty(spark):
    none = spark.createDataFrame([], "node long")
    assert graph.importance(none, spark.createDataFrame([], "src long, dst long, weight double")).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_players_have_the_importance_of_their_games(spark, which, small_dir, odd_dir):
    source = small_dir if which == "small" else odd_dir
    details = read_raw(spark, source, "game_details")
    players = [r[0] for r in details.select("player_id").where("player_id IS NOT NULL").distinct().collect()]
    edges = plans.pair_edges_from(details).where("edge_type = 'shares_team'").select(
        F.col("subject_identifier").cast("long"), F.col("object_identifier").cast("long"),
        F.get_json_object("properties", "$.num_games").cast("double"),
    )
    want = solved(players, [tuple(r) for r in edges.collect()])
    got = {int(r.player_id): r.importance for r in plans.graph_player_importance(spark, source).collect()}
    assert got == pytest.approx(want, abs=1e-4)
