"""Hand-worked cases for the column functions and operators, including odd inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimcraft.functions.bands import QUALITY_BANDS, band, scoring_class
from dimcraft.functions.clock import clock_minutes
from dimcraft.functions.markers import marker_flag
from dimcraft.functions.times import parse_event_time
from dimcraft.operators import cumulative, graph, scd
from dimcraft.operators.dedup import dedup_first


def test_clock_minutes(spark):
    cases = {
        "12": 12.0, "34:30:00": 34.5, "07:15": 7.25, "12:": None, "": None, ":30": None, "a:10": None,
        "12.5:30": 13.0, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r.m: r.x for r in df.select("m", clock_minutes(F.col("m")).alias("x")).collect()}
    assert got == cases


def test_event_time_validity(spark):
    # Made-up time texts for the test, valid and invalid.
    cases = {
        "2023-01-05 10:00:00": dt.datetime(2023, 1, 5, 10),
        "2023-01-05T10:00:00.123": dt.datetime(2023, 1, 5, 10, 0, 0, 123000),
        "2023-01-05 10:00:00.123456": dt.datetime(2023, 1, 5, 10, 0, 0, 123456),
        "2023-01-05 10:00:00.1234567": None, "2023-02-30 10:00:00": None, "2023-01-01 24:00:00": None,
        "0000-00-00 00:00:00": None, "1/14/2023 8:03 PM": None, "null": None, "": None, "2023-01-05": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_event_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in [20.0, 20.1, 15.0, 10.0, 10.5, None]], "pts float")
    got = [r.c for r in df.select(scoring_class(F.col("pts")).alias("c")).collect()]
    assert got == ["good", "star", "average", "bad", "average", "bad"]
    q = spark.createDataFrame([(v,) for v in [8.5, 7.0, 6.0, 5.9, None]], "m double")
    got = [r.c for r in q.select(band(F.col("m"), QUALITY_BANDS).alias("c")).collect()]
    assert got == ["star", "average", "bad", None, None]


def test_marker_flags_are_case_sensitive(spark):
    df = spark.createDataFrame([("DNP - Rest",), ("dnp - rest",), (" DNP",), (None,)], "c string")
    got = [r.f for r in df.select(marker_flag(F.col("c"), "DNP").alias("f")).collect()]
    assert got == [True, False, True, False]


def test_null_class_changes_are_detected(spark):
    # Made-up snapshots: one key going good, NULL, good, with one extra repeat of good.
    df = spark.createDataFrame(
        [("a", 1, "good"), ("a", 2, None), ("a", 3, "good"), ("a", 4, "good")], "k string, p int, c string"
    )
    flags = [r.change_indicator for r in scd.change_flags(df, ["k"], "p", ["c"]).orderBy("p").collect()]
    assert flags == [0, 1, 1, 0]
    runs = scd.scd2_backfill(df, ["k"], "p", ["c"], 4, "s", "e", "v").orderBy("s").collect()
    assert [(r.c, r.s, r.e) for r in runs] == [("good", 1, 1), (None, 2, 2), ("good", 3, 4)]


def test_scd_step_keeps_rows_of_keys_missing_from_snapshot(spark):
    # Made-up history version 2 and snapshot 3 covering every branch of the step.
    version = spark.createDataFrame(
        [("same", "x", 1, 2, 2), ("chg", "x", 1, 2, 2), ("gone", "x", 2, 2, 2), ("old", "x", 1, 1, 2),
         ("old", "y", 2, 2, 2)],
        "k string, c string, s int, e int, v int",
    )
    snap = spark.createDataFrame([("same", "x"), ("chg", None), ("new", "z"), ("old", "y")], "k string, c string")
    out = scd.scd2_step(version, snap, ["k"], ["c"], "s", "e", "v", 2, 3)
    got = sorted(((r.k, r.c, r.s, r.e, r.v) for r in out.collect()), key=repr)
    assert got == sorted([
        ("same", "x", 1, 3, 3), ("chg", "x", 1, 2, 3), ("chg", None, 3, 3, 3), ("gone", "x", 2, 2, 3),
        ("old", "x", 1, 1, 3), ("old", "y", 2, 3, 3), ("new", "z", 3, 3, 3),
    ], key=repr)


def test_history_ratio_guards_zero_and_null(spark):
    df = spark.createDataFrame(
        [("z", [(1, 0.0), (2, 5.0)]), ("n", [(1, None), (2, 5.0)]), ("r", [(1, 2.0), (2, 5.0)])],
        "k string, h array<struct<p:int,pts:float>>",
    )
    got = [(r.k, r.x) for r in cumulative.history_ratio(df, ["k"], "h", "pts", "x").collect()]
    assert got == [("n", None), ("z", 5.0), ("r", 2.5)]


def test_dedup_keeps_first_in_order(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "d")], "k int, o int, v string")
    got = sorted((r.k, r.v) for r in dedup_first(df, ["k"], ["o"]).collect())
    assert got == [(1, "a"), (2, "d")]


def test_pairs_skip_namesakes_and_null_names(spark):
    # Made-up game rows: players 3 and 2 share a name; player 4 has none.
    df = spark.createDataFrame(
        [(1, 1, "Ann"), (1, 2, "Bo"), (1, 3, "Bo"), (1, 4, None), (2, 2, "Bo"), (2, 1, "Ann")],
        "g int, p int, n string",
    )
    got = sorted((r.a_p, r.b_p, r.a_g) for r in graph.pair_rows(df, "g", "p", "n", []).collect())
    assert got == [(2, 1, 1), (2, 1, 2), (3, 1, 1)]


def test_connected_components_follow_chains(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "node long")
    # A chain 5-4-3-2 wired in reverse order, a pair 7-8, and isolated 1 and 6.
    links = spark.createDataFrame([(5, 4), (3, 4), (2, 3), (8, 7)], "src long, dst long")
    got = {r.node: r.component for r in graph.connected_components(nodes, links).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 6, 7: 7, 8: 7}


def test_scale_settings_bound_partition_size():
    from dimcraft.settings import MB, scale_settings

    s = scale_settings(30 * (1 << 40))
    assert int(s["spark.sql.shuffle.partitions"]) * 256 * MB >= 30 * (1 << 40)
    assert scale_settings(1)["spark.sql.shuffle.partitions"] == "200"


def test_command_line_runs_a_job_and_writes(spark, small_dir, scratch):
    from dimcraft.__main__ import main

    main(["facts.team_season_records", small_dir, "--out", f"{scratch}/records", "--partition-by", "season"])
    assert spark.read.parquet(f"{scratch}/records").count() > 0
    main(["players.players_improvement_report", small_dir, "--show", "2"])
