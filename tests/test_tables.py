"""Table jobs: partitioned writes, reruns, resume after a stop, merges and checks."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from compare import rows_of
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimcraft.operators import checks
from dimcraft.plans import activity, actors, facts, graph, players
from dimcraft.sources.raw import read_raw
from dimcraft.sources.tables import PartitionedTable


def same_rows(a, b):
    assert sorted(a.columns) == sorted(b.columns), (a.columns, b.columns)
    cols = sorted(a.columns)
    ra, rb = rows_of(cols, a.select(cols).collect()), rows_of(cols, b.select(cols).collect())
    assert ra == rb, (list(ra - rb)[:3], list(rb - ra)[:3])


def test_players_table_resumes_and_reruns(spark, odd_dir, scratch):
    path = f"{scratch}/players"
    # A stopped build: seasons through 2010 are complete.
    written = players.build_players_table(spark, odd_dir, path, through=2010, seasons_per_job=4)
    assert written[0] == 1996 and written[-1] == 2010
    resumed = players.build_players_table(spark, odd_dir, path, through=2022, seasons_per_job=5)
    assert resumed == list(range(2011, 2023))
    assert players.build_players_table(spark, odd_dir, path, through=2022) == []
    stored = players.players_table(path).read(spark)
    same_rows(stored, players.players_cumulative_backfill(spark, odd_dir))
    assert stored.schema["seasons_stats"].dataType == players.PLAYERS_SCHEMA["seasons_stats"].dataType


def test_advancing_a_season_replaces_only_that_season(spark, odd_dir, scratch):
    path = f"{scratch}/players"
    players.build_players_table(spark, odd_dir, path, through=2009)
    players.advance_players_table(spark, odd_dir, path, 2010)
    players.advance_players_table(spark, odd_dir, path, 2010)
    t = players.players_table(path).read(spark)
    assert t.where("current_season = 2010").count() == players.players_cumulative_step(spark, odd_dir).count()
    same_rows(t, players.players_cumulative_backfill(spark, odd_dir, 2010))


def test_rollover_completes_after_a_stop_between_writes(spark, odd_dir, scratch):
    pp, sp = f"{scratch}/players", f"{scratch}/players_scd"
    players.build_players_table(spark, odd_dir, pp, through=2021)
    players.write_players_scd_version(spark, pp, sp, 2021)
    # The first write of the rollover happened, then the job stopped.
    players.advance_players_table(spark, odd_dir, pp, 2022)
    expected = players.players_scd_backfill(spark, odd_dir, 2022)
    out = players.rollover_season(spark, odd_dir, pp, sp, 2022)
    same_rows(out.select(*players.SCD_COLUMNS), expected)
    again = players.rollover_season(spark, odd_dir, pp, sp, 2022)
    same_rows(again.select(*players.SCD_COLUMNS), expected)
    v2021 = players.players_scd_table(sp).read(spark).where("current_season = 2021")
    same_rows(v2021, players.players_scd_backfill(spark, odd_dir, 2021))


def test_actor_tables(spark, odd_dir, scratch):
    ap, sp = f"{scratch}/actors", f"{scratch}/actors_scd"
    actors.build_actors_table(spark, odd_dir, ap, through=2020)
    actors.write_actors_scd_version(spark, ap, sp, 2020)
    actors.advance_actors_table(spark, odd_dir, ap, 2021)
    actors.advance_actors_scd(spark, ap, sp, 2021)
    same_rows(actors.actors_table(ap).read(spark), actors.actors_cumulative_backfill(spark, odd_dir))
    v = actors.actors_scd_table(sp).read(spark).where("current_year = 2021")
    same_rows(v, actors.actors_scd_backfill(spark, odd_dir, 2021))


def test_users_cumulated_table(spark, odd_dir, scratch):
    path = f"{scratch}/users_cumulated"
    activity.build_users_cumulated(spark, odd_dir, path, through=dt.date(2023, 1, 10))
    assert activity.build_users_cumulated(spark, odd_dir, path)[0] == dt.date(2023, 1, 11)
    activity.advance_users_cumulated(spark, odd_dir, path, dt.date(2023, 1, 31))
    same_rows(activity.users_cumulated_table(path).read(spark), activity.users_cumulated_backfill(spark, odd_dir))


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.9])
def test_fact_merge_equals_rebuild_and_is_idempotent(spark, odd_dir, scratch, fraction):
    details = read_raw(spark, odd_dir, "game_details")
    games = read_raw(spark, odd_dir, "games")
    split = details.approxQuantile("src_order", [fraction], 0.0)[0] if fraction else -1
    path = f"{scratch}/fct"
    facts.load_fact_table(spark, details.where(F.col("src_order") < split), games, path, f"{scratch}/collisions")
    batch = details.where(F.col("src_order") >= split)
    facts.merge_fact_batch(spark, path, batch, games)
    facts.merge_fact_batch(spark, path, batch, games)
    stored = facts.fact_table(path).read(spark).drop("game_id", "src_order")
    same_rows(stored.select(*facts.FACT_COLUMNS), facts.fct_game_details_load(spark, odd_dir))


@pytest.mark.parametrize("fraction", [0.2, 0.8])
def test_player_vertex_merge_equals_rebuild(spark, odd_dir, scratch, fraction):
    details = read_raw(spark, odd_dir, "game_details")
    split = details.approxQuantile("src_order", [fraction], 0.0)[0]
    out = graph.graph_player_vertices_merge(spark, odd_dir, split=split)
    full = graph.graph_player_vertices(spark, odd_dir)
    assert rows_of(full.columns, out.collect()) == rows_of(full.columns, full.collect())


def test_vertex_batches_merge_in_any_order_and_repeat_safely(spark, odd_dir, scratch):
    details = read_raw(spark, odd_dir, "game_details")
    a, b = details.approxQuantile("src_order", [0.3, 0.7], 0.0)
    batches = {1: F.col("src_order") <= a, 2: (F.col("src_order") > a) & (F.col("src_order") <= b), 3: F.col("src_order") > b}
    path = f"{scratch}/vertices"
    full = graph.graph_player_vertices(spark, odd_dir)
    want = rows_of(full.columns, full.collect())
    for batch in (1, 3, 2, 3):
        graph.merge_player_vertices(path, details.where(batches[batch]), batch)
    assert rows_of(full.columns, graph.stored_player_vertices(spark, path).collect()) == want
    # One player's rows leave the other players' parts of the table alone.
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/bucket=*/*.parquet")}
    graph.merge_player_vertices(path, details.where(F.col("player_id") == details.first().player_id), 4)
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/bucket=*/*.parquet")}
    assert len(before) > 10 and len(before.items() - after.items()) == 1


def test_reload_drops_what_a_moved_game_left_behind(spark, small_dir, scratch):
    details, games = read_raw(spark, small_dir, "game_details"), read_raw(spark, small_dir, "games")
    path = f"{scratch}/fct"
    facts.load_fact_table(spark, details, games, path)
    season, game = details.join(games, "game_id").select("season", "game_id").first()
    moved = games.withColumn(
        "game_date_est", F.when(F.col("game_id") == game, F.date_add("game_date_est", 400)).otherwise(F.col("game_date_est"))
    )
    facts.load_fact_table(spark, details, moved.where(F.col("season") == season), path)
    want = facts.build_fact(details, moved)
    same_rows(facts.fact_table(path).read(spark).select(*facts.FACT_COLUMNS), want.select(*facts.FACT_COLUMNS))


def test_merge_follows_a_moved_game(spark, small_dir, scratch):
    details, games = read_raw(spark, small_dir, "game_details"), read_raw(spark, small_dir, "games")
    path = f"{scratch}/fct"
    facts.load_fact_table(spark, details, games, path)
    home = F.col("game_id") == details.join(games, "game_id").agg(F.min("game_id")).first()[0]
    day = games.where(home).first().game_date_est
    # The game moves into another season and its teams change sides.
    moved = games.withColumns({
        "game_date_est": F.when(home, F.date_sub("game_date_est", 300)).otherwise(F.col("game_date_est")),
        "season": F.when(home, F.col("season") - 1).otherwise(F.col("season")),
        "home_team_id": F.when(home, F.col("visitor_team_id")).otherwise(F.col("home_team_id")),
    })
    again = details.where(home).limit(3)
    for _ in range(2):
        facts.merge_fact_batch(spark, path, again, moved)
        stored = facts.fact_table(path).read(spark)
        same_rows(stored.select(*facts.FACT_COLUMNS), facts.build_fact(details, moved))
    others = games.where(~home & (F.col("game_date_est") == F.lit(day))).join(details, "game_id").count()
    assert others or stored.where(F.col("game_date") == F.lit(day)).isEmpty()
    assert facts.reschedule_games(spark, path, moved).isEmpty()


def test_only_touched_partitions_are_read(spark, scratch):
    table = PartitionedTable(f"{scratch}/days", ["day", "hour"], T._parse_datatype_string("id long, day date, hour int"))
    days = spark.range(400).select("id", F.date_add(F.lit(dt.date(2022, 1, 1)), F.col("id").cast("int")).alias("day"), (F.col("id") % 2).cast("int").alias("hour"))
    table.write(days.unionByName(spark.range(400, 401).select("id", F.lit(None).cast("date").alias("day"), F.lit(0).alias("hour"))))
    touched = days.where("id IN (3, 390)").unionByName(days.limit(1).withColumns({"id": F.lit(0), "day": F.lit(None).cast("date")}))
    for columns in (["day"], ["day", "hour"]):
        read = table.read_touched(spark, touched.select(*columns))
        assert sorted(r.id for r in read.collect()) == [3, 390, 400]
        assert len(read.inputFiles()) == 3
    assert table.read_touched(spark, days.select(F.date_add("day", 9999).alias("day"))).isEmpty()
    assert len(table.partition_values(spark)) == 400


def test_rewrite_empties_partitions_without_rows(spark, scratch):
    table = PartitionedTable(f"{scratch}/t", ["p"], T._parse_datatype_string("v int, p string"))
    rows = spark.createDataFrame([(1, "a/b"), (2, "c"), (3, None), (4, "d")], "v int, p string")
    table.write(rows)
    table.rewrite(spark.createDataFrame([(5, "c")], "v int, p string"), rows.where("p IS NULL OR p <> 'd'"))
    assert {(r.v, r.p) for r in table.read(spark).collect()} == {(5, "c"), (4, "d")}


def test_full_ingest_drops_vanished_partitions(spark, small_dir, scratch):
    pq = f"{scratch}/less"
    read_raw(spark, small_dir, "web_events").where("event_time < '2023-01-05'").write.parquet(f"{pq}/web_events.parquet")
    for source in (small_dir, pq):
        activity.ingest_web_events(spark, source, f"{scratch}/events", f"{scratch}/bad")
    assert spark.read.parquet(f"{scratch}/events").agg(F.max("day")).first()[0] < dt.date(2023, 1, 5)
    v = graph.graph_vertices_load(spark, small_dir)
    graph.write_vertices(v, f"{scratch}/v")
    graph.write_vertices(v.where("type <> 'team'"), f"{scratch}/v")
    assert spark.read.parquet(f"{scratch}/v").where("type = 'team'").isEmpty()


def test_one_players_class_from_the_stored_history(spark, small_dir, scratch):
    path = f"{scratch}/history"
    players.players_scd_table(path).write(players.players_scd_backfill(spark, small_dir, 2022))
    want = players.players_scd_point_lookup(spark, small_dir).where("season = 2015 AND scoring_class IS NOT NULL").first()
    got = players.player_class_at(spark, path, 2022, want.player_name, 2015)
    assert [(r.scoring_class, r.start_season) for r in got.collect()] == [(want.scoring_class, want.start_season)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(player_name,{want.player_name})" in plan and "PartitionFilters: [isnotnull(current_season" in plan


def test_graph_tables_check_keys_before_writing(spark, small_dir, scratch):
    v = graph.graph_vertices_load(spark, small_dir)
    graph.write_vertices(v, f"{scratch}/vertices")
    e = graph.graph_edges_load(spark, small_dir)
    graph.write_edges(e, f"{scratch}/edges")
    assert spark.read.parquet(f"{scratch}/edges").count() == e.count()
    with pytest.raises(checks.CheckFailed):
        graph.write_vertices(v.unionByName(v.limit(1)), f"{scratch}/vertices_bad")


def test_planted_violations_are_found(spark):
    # Made-up rows for the test: one repeated key, one NULL key part, one label outside the domain.
    df = spark.createDataFrame(
        [("a", 1, "star"), ("a", 1, "star"), ("b", None, "Star"), ("c", 2, None)], "k string, p int, cls string"
    )
    kv = {(r.k, r.p): (r.n_rows, r.n_distinct_rows) for r in checks.key_violations(df, ["k", "p"]).collect()}
    assert kv == {("a", 1): (2, 1), ("b", None): (1, 1)}
    dv = checks.domain_violations(df, "cls", ["star", "good", "average", "bad"]).collect()
    assert [(r.cls, r.n_rows) for r in dv] == [("Star", 1)]
    with pytest.raises(checks.CheckFailed):
        checks.enforce(checks.domain_violations(df, "cls", ["star"]), True, "cls")


def test_partitioned_table_round_trip_with_empty_seed(spark, scratch):
    schema = T.StructType([*players.PLAYERS_SCD_SCHEMA.fields, T.StructField("p", T.IntegerType())])
    t = PartitionedTable(f"{scratch}/t", ["p"], schema)
    assert t.partition_values(spark) == []
    t.create(spark)
    assert t.read(spark).count() == 0


def test_ingest_writes_keyed_rows_and_quarantines_the_rest(spark, odd_dir, scratch):
    players.ingest_player_seasons(spark, odd_dir, f"{scratch}/ps", f"{scratch}/ps_q")
    stored = spark.read.parquet(f"{scratch}/ps")
    same_rows(stored.select(*players.player_seasons_ingest(spark, odd_dir).columns),
              players.player_seasons_ingest(spark, odd_dir))
    raw = read_raw(spark, odd_dir, "actor_films")
    actors.ingest_actor_films(spark, odd_dir, f"{scratch}/af", f"{scratch}/af_q")
    stored = spark.read.parquet(f"{scratch}/af")
    same_rows(stored.select(*raw.columns), actors.actor_films_ingest(spark, odd_dir))
    n_null = raw.where("actorid IS NULL OR filmid IS NULL OR year IS NULL").count()
    assert spark.read.parquet(f"{scratch}/af_q").count() == n_null


def test_stored_snapshot_lookup_reads_one_partition(spark, odd_dir, scratch):
    path = f"{scratch}/players"
    players.build_players_table(spark, odd_dir, path, through=2016)
    at = players.players_at(spark, path, 2015)
    assert "PartitionFilters: [isnotnull(current_season" in at._jdf.queryExecution().executedPlan().toString()
    same_rows(players.snapshot_summary(at), players.players_snapshot_at_season(spark, odd_dir))
    apath = f"{scratch}/actors"
    actors.build_actors_table(spark, odd_dir, apath, through=2010)
    a = actors.actors_at(spark, apath, 2010)
    assert a.count() == actors.actors_snapshot_at_year(spark, odd_dir).count()


def test_web_event_ingest_writes_valid_rows_by_day(spark, odd_dir, scratch):
    activity.ingest_web_events(spark, odd_dir, f"{scratch}/events", f"{scratch}/bad")
    stored = spark.read.parquet(f"{scratch}/events")
    same_rows(stored.drop("day"), activity.web_events_parse_quarantine(spark, odd_dir))
    assert stored.where("day <> CAST(event_ts AS DATE)").count() == 0
    bad = spark.read.parquet(f"{scratch}/bad")
    assert bad.count() == activity.read_raw(spark, odd_dir, "web_events").count() - activity.with_event_ts(
        activity.read_raw(spark, odd_dir, "web_events")).where("event_ts IS NOT NULL").count()


def test_box_score_quarantine_splits_rows_by_rule(spark, odd_dir, scratch):
    import duckdb

    kept = facts.quarantine_game_details(spark, odd_dir, f"{scratch}/quarantine")
    side = spark.read.parquet(f"{scratch}/quarantine")
    con = duckdb.connect()
    src = f"{odd_dir}/game_details.parquet"
    games = f"{odd_dir}/games.parquet"
    orphan = f"game_id NOT IN (SELECT game_id FROM read_parquet('{games}'))"
    bad_min = "min IS NOT NULL AND NOT regexp_full_match(min, '[0-9]+(:[0-9]{2})?')"
    n_orphan = con.sql(f"SELECT count(*) FROM read_parquet('{src}') WHERE {orphan}").fetchall()[0][0]
    n_bad = con.sql(f"SELECT count(*) FROM read_parquet('{src}') WHERE NOT ({orphan}) AND {bad_min}").fetchall()[0][0]
    n_all = con.sql(f"SELECT count(*) FROM read_parquet('{src}')").fetchall()[0][0]
    got = {r.reason: r.n for r in side.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert got.get("orphan_game", 0) == n_orphan and got.get("bad_minutes", 0) == n_bad
    assert kept.count() == n_all - n_orphan - n_bad


def test_fact_load_reports_key_collisions_without_failing(spark, odd_dir, scratch):
    details, games = read_raw(spark, odd_dir, "game_details"), read_raw(spark, odd_dir, "games")
    facts.load_fact_table(spark, details, games, f"{scratch}/fct", f"{scratch}/collisions")
    same_rows(spark.read.parquet(f"{scratch}/collisions"), facts.fct_game_details_key_check(spark, odd_dir))


def test_components_table_is_written(spark, small_dir, scratch):
    graph.write_teammate_components(spark, small_dir, f"{scratch}/components")
    same_rows(spark.read.parquet(f"{scratch}/components"), graph.graph_teammate_components(spark, small_dir))
