"""Laws between jobs: a step equals the backfill, an increment equals the backfill,
unnesting returns the input, and results do not depend on input order or partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import rows_of
from pyspark.sql import functions as F

from dimcraft.operators import scd
from dimcraft.plans import activity, actors, players


def same_rows(a, b):
    assert a.columns == b.columns, (a.columns, b.columns)
    ra, rb = rows_of(a.columns, a.collect()), rows_of(b.columns, b.collect())
    assert ra == rb, (sum((ra - rb).values()), list(ra - rb)[:3], sum((rb - ra).values()), list(rb - ra)[:3])


@pytest.mark.parametrize("season", [1997, 2005, 2016, 2022])
def test_player_step_equals_backfill(spark, odd_dir, season):
    facts = players.season_facts(spark, odd_dir)
    prev = players.players_snapshots(facts, season - 1, since=season - 1)
    stepped = players.players_step(prev, facts, season)
    full = players.players_snapshots(players.season_rows(spark, odd_dir), season, since=season)
    same_rows(stepped, full)


@pytest.mark.parametrize("year", [1971, 2000, 2021])
def test_actor_step_equals_backfill(spark, odd_dir, year):
    rows = actors.film_rows(spark, odd_dir)
    prev = actors.actors_snapshots(rows, year - 1, since=year - 1)
    stepped = actors.actors_step(prev, rows, year)
    same_rows(stepped, actors.actors_snapshots(rows, year, since=year))


@pytest.mark.parametrize("day", [dt.date(2023, 1, 2), dt.date(2023, 1, 17), dt.date(2023, 1, 31)])
def test_datelist_step_equals_backfill(spark, odd_dir, day):
    rows = activity.counted(activity.read_raw(spark, odd_dir, "web_events"))
    prev = activity.datelist_snapshots(rows, day - dt.timedelta(days=1), since=day - dt.timedelta(days=1))
    same_rows(activity.datelist_step(prev, rows, day), activity.datelist_snapshots(rows, day, since=day))


@pytest.mark.parametrize("season", [2000, 2021, 2022])
def test_player_scd_increment_equals_backfill(spark, odd_dir, season):
    rows = players.season_rows(spark, odd_dir)
    snaps = players.players_snapshots(rows, season)
    version = players.players_scd_version(snaps, season - 1)
    snapshot = snaps.where(F.col("current_season") == season)
    same_rows(players.players_scd_advance(version, snapshot, season - 1, season),
              players.players_scd_version(snaps, season))


def test_actor_scd_increment_equals_backfill(spark, odd_dir):
    rows = actors.film_rows(spark, odd_dir)
    snaps = actors.actors_snapshots(rows, 2021)
    version = actors.actors_scd_version(snaps, 2020)
    snapshot = snaps.where(F.col("current_year") == 2021)
    same_rows(actors.actors_scd_advance(version, snapshot, 2020, 2021), actors.actors_scd_version(snaps, 2021))


def test_scd_runs_cover_every_season_without_overlap(spark, odd_dir):
    v = players.players_scd_backfill(spark, odd_dir, 2021)
    expanded = v.select("player_name", F.explode(F.sequence("start_season", "end_season")).alias("s"))
    snaps = players.players_cumulative_backfill(spark, odd_dir, 2021).select("player_name", F.col("current_season").alias("s"))
    same_rows(expanded, snaps)


def test_scd_step_is_union_of_branches(spark, odd_dir):
    rows = players.season_rows(spark, odd_dir)
    snaps = players.players_snapshots(rows, 2022)
    version = players.players_scd_version(snaps, 2021)
    snapshot = snaps.where(F.col("current_season") == 2022)
    keys, tracked = ["player_name"], ["scoring_class", "is_active"]
    open_ = scd.open_rows(version, "end_season", 2021)
    cols = ["player_name", "scoring_class", "is_active", "start_season", "end_season"]
    args = (keys, tracked, "start_season", "end_season", 2022)
    branches = (
        scd.scd2_unchanged(open_, snapshot, *args).select(cols)
        .unionByName(scd.scd2_changed(open_, snapshot, *args).select(cols))
        .unionByName(scd.scd2_new(open_, snapshot, *args).select(cols))
        .unionByName(scd.closed_rows(version, "end_season", 2021).select(cols))
        .unionByName(open_.join(snapshot, keys, "left_anti").select(cols))
    )
    stepped = players.players_scd_advance(version, snapshot, 2021, 2022).select(cols)
    same_rows(stepped, branches)


def test_unnesting_last_snapshot_returns_input(spark, odd_dir):
    flat = players.players_history_unnest(spark, odd_dir)
    raw = players.season_facts(spark, odd_dir).select("player_name", "season", "gp", "pts", "reb", "ast")
    same_rows(flat, raw)


def test_result_independent_of_input_order_and_partitions(spark, odd_dir):
    rows = players.season_rows(spark, odd_dir)
    shuffled = rows.repartition(13).orderBy(F.rand(7)).repartition(5)
    same_rows(players.players_snapshots(rows, 2022), players.players_snapshots(shuffled, 2022))
    e = activity.read_raw(spark, odd_dir, "web_events")
    same_rows(activity.datelist_snapshots(activity.counted(e), activity.MONTH_END),
              activity.datelist_snapshots(activity.counted(e.repartition(11).orderBy(F.rand(3))), activity.MONTH_END))
