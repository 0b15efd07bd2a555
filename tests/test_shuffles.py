"""How often large tables are shuffled, and over how many tasks their work is dealt. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from dimcraft.operators import graph as graph_operators
from dimcraft.operators.dedup import distinct_rows
from dimcraft.plans import  graph

DAY = dt.datetime(2023, 1, 5)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def visits(spark, minutes_and_devices):
    rows = [(1, DAY + dt.timedelta(minutes=m), f"/{m}", d) for m, d in minutes_and_devices]
    return spark.createDataFrame(rows, "user_id long, event_ts timestamp_ntz, url string, device_id long")


def test_mostly_distinct_rows_are_shuffled_before_repeats_are_looked_for(spark):
    rows = distinct_rows(spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "b")], "n int, s string"))
    after, _, before = plan_of(rows).partition("Exchange")
    assert "Aggregate" in after and "Aggregate" not in before and "Exchange" not in before
    assert sorted(map(str, (tuple(r) for r in rows.collect()))) == ["(1, None)", "(2, 'a')", "(2, 'b')"]


def test_more_box_scores_are_paired_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "ROWS_PER_PAIR_TASK", 1)
    rows = [(g, p, f"P{p}", "T", 1, g * 10 + p) for g in range(50) for p in range(4)]
    details = spark.createDataFrame(
        rows, "game_id long, player_id int, player_name string, team_abbreviation string, pts int, src_order long")
    edges = graph.pair_edges_from(details)
    assert re.search(r"hashpartitioning\(game_id#\d+L?, 200\), REPARTITION_BY_NUM", plan_of(edges))
    assert edges.count() == 6


def test_dangling_edges_are_found_without_sorting_edges(spark):
    vertices = spark.createDataFrame([("1", "player", "{}"), ("2", "player", "{}"), ("2", "game", "{}")], graph_operators.VERTEX_COLUMNS)
    ends = [("2", "player", "1", "player"), ("1", "player", "1", "game"), ("3", "player", "2", "game"), ("3", "player", "4", "player")]
    edges = spark.createDataFrame([(*e, "link", "{}") for e in ends], graph_operators.EDGE_COLUMNS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = graph_operators.dangling_edges(vertices, edges)
        assert "Sort" not in plan_of(found)
        got = sorted((r.subject_identifier, r.object_identifier, r.missing_subject, r.missing_object) for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == [("1", "1", False, True), ("3", "2", True, False), ("3", "4", True, True)]


def test_importance_shuffles_links_once(spark, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    rounds = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint

    def watched(df, *args, **kwargs):
        if "received" in (plan := plan_of(df)):
            rounds.append(plan)
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", watched)
    try:
        links = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0)], "src long, dst long, weight double")
        graph_operators.importance(spark.range(1, 4).withColumnRenamed("id", "node"), links, tolerance=0.5).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # What nodes have, what they hand on, and the nodes that receive it.
    assert rounds and all(p.partition("InMemoryRelation")[0].count("Exchange") == 3 for p in rounds), rounds[0]
