"""Packed days, user sketches and box-score versions: steps equal a rebuild, and repeats change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import rows_of
from pyspark.sql import functions as F

from dimcraft.plans import activity, engagement, versions
from dimcraft.sources.raw import read_raw


def test_packed_days_advance_by_one_shift(spark, small_dir, scratch):
    day = dt.date(2023, 1, 20)
    packed = engagement.packed_datelists(activity.users_cumulated_backfill(spark, small_dir, day))
    path = f"{scratch}/bits"
    engagement.bits_table(path).write(packed.where(F.col("date") < F.lit(day)))
    engagement.advance_bits(spark, small_dir, path, day)
    columns = ["user_id", "activity_bits", "date"]
    assert rows_of(columns, engagement.bits_table(path).read(spark).select(*columns).collect()) == rows_of(columns, packed.select(*columns).collect())


def test_days_older_than_the_bits_are_forgotten(spark):
    days = [dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 2, 2), dt.date(2023, 3, 1)]
    row = spark.createDataFrame([(days,)], "d array<date>").select(engagement.pack_days(F.col("d"), F.lit(dt.date(2023, 2, 2)))).first()
    assert row[0] == (1 << 31) + 1


def test_sketches_answer_every_period(spark, small_dir, scratch):
    events = read_raw(spark, small_dir, "web_events")
    late = F.col("event_time").startswith("2023-01-1")
    path = f"{scratch}/sketches"
    for part in (events.where(~late), events.where(late), events.where(late)):
        engagement.add_to_sketches(spark, path, part)
    by_day: dict[dt.date, set] = {}
    for user, day in activity.active_pairs(events).collect():
        by_day.setdefault(day, set()).add(user)
    got = engagement.users_of_periods(spark, path).collect()
    assert len(got) == 31 * 32 // 2
    for first, last, estimate in got:
        exact = len(set().union(*(users for day, users in by_day.items() if first <= day <= last)))
        assert estimate == pytest.approx(exact, rel=0.02), (first, last)


def test_deliveries_extend_the_version_history(spark, odd_dir, scratch):
    details, games = read_raw(spark, odd_dir, "game_details"), read_raw(spark, odd_dir, "games")
    some = details.where("game_id % 40 = 3")
    (cut,) = some.approxQuantile("src_order", [0.9], 0.0)
    path = f"{scratch}/versions"
    for part in (F.col("src_order") <= cut, F.col("src_order") > cut, F.col("src_order") > cut):
        versions.merge_versions(spark, path, some.where(part), games)
    stored = versions.version_table(path).read(spark)
    want = versions.versions_of(versions.delivered_lines(some, games)).select(*stored.columns)
    assert rows_of(stored.columns, stored.collect()) == rows_of(stored.columns, want.collect())
    # What was known after the first delivery is what that delivery alone says.
    last = some.where(F.col("src_order") <= cut).groupBy("game_id", "team_id", "player_id").agg(F.max_by("pts", "src_order").alias("pts"))
    known = versions.season_points_as_known(stored, int(cut)).agg(F.sum("total_pts")).first()[0]
    assert known == last.agg(F.sum("pts")).first()[0]
