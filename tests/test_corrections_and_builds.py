"""Late deliveries merged into stored tables, session facts, and published warehouse builds."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from test_tables import same_rows

from dimcraft.operators.checks import CheckFailed
from dimcraft.plans import activity, graph, players, warehouse
from dimcraft.sources.raw import SCHEMAS, read_raw


def files(path: str) -> set[str]:
    return set(glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_late_events_give_the_rebuilt_table_and_merge_once(spark, small_dir, scratch):
    events = read_raw(spark, small_dir, "web_events")
    late = F.col("event_time").contains("T")
    path = f"{scratch}/users_cumulated"
    table = activity.users_cumulated_table(path)
    table.write(activity.datelist_snapshots(activity.counted(events.where(~late)), activity.MONTH_END))
    assert not activity.merge_late_events(spark, path, events.where(late)).isEmpty()
    same_rows(table.read(spark), activity.users_cumulated_backfill(spark, small_dir))
    before = files(path)
    assert activity.merge_late_events(spark, path, events.where(late)).isEmpty()
    assert files(path) == before


def test_a_late_season_rewrites_later_snapshots_only(spark, small_dir, scratch):
    facts = players.season_rows(spark, small_dir)
    late = facts.where("season = 2010")
    pp, sp = f"{scratch}/players", f"{scratch}/players_scd"
    players.players_table(pp).write(players.players_snapshots(facts.where("season <> 2010"), 2022))
    players.write_players_scd_version(spark, pp, sp, 2022)
    old = players.players_scd_table(sp).read(spark).checkpoint()
    earlier = {f for f in files(pp) if int(f.split("current_season=")[1][:4]) < 2010}
    changes = players.correct_players_season(spark, facts, late, pp, sp, 2010)
    assert earlier and earlier <= files(pp)
    same_rows(players.players_table(pp).read(spark), players.players_cumulative_backfill(spark, small_dir))
    same_rows(players.players_scd_table(sp).read(spark), players.players_scd_backfill(spark, small_dir, 2022))
    assert players.correct_players_season(spark, facts, late, pp, sp, 2010).isEmpty()
    # The snapshots were written, then the job stopped: a rerun mends the history and reports the same changes.
    players.players_scd_table(sp).write(old)
    same_rows(players.correct_players_season(spark, facts, late, pp, sp, 2010), changes)
    same_rows(players.players_scd_table(sp).read(spark), players.players_scd_backfill(spark, small_dir, 2022))


def test_only_complete_and_checked_builds_are_published(spark, small_dir, scratch, monkeypatch):
    root, empty = f"{scratch}/warehouse", f"{scratch}/empty"
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    with pytest.raises(LookupError):
        warehouse.published_table(spark, root, "players")
    report = warehouse.build_warehouse(spark, empty, root)
    assert {(r.table_name, r.n_rows) for r in report.collect()} == {(name, 0) for name in warehouse.KEYS}
    warehouse.build_warehouse(spark, small_dir, root)
    vertices = graph.all_vertices(spark, small_dir)
    same_rows(warehouse.published_table(spark, root, "vertices"), vertices)
    builds = len(os.listdir(root))
    with monkeypatch.context() as m:
        m.setattr(graph, "all_vertices", lambda *_: vertices.union(vertices))
        with pytest.raises(CheckFailed):
            warehouse.build_warehouse(spark, empty, root)
    assert len(os.listdir(root)) == builds + 1 and warehouse.published_builds(spark, root).count() == 2
    same_rows(warehouse.published_table(spark, root, "vertices"), vertices)
