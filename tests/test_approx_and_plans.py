"""Approximate results against brute force, and physical-plan properties of the jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimcraft.plans import activity, facts, graph, players


def test_daily_active_estimate_within_two_percent(spark, odd_dir):
    est = {r.date_active: r.est_users for r in activity.daily_active_users_approx(spark, odd_dir).collect()}
    exact = {r.date_active: r.n_users for r in activity.daily_active_user_counts(spark, odd_dir).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.02 * n, (d, est[d], n)


def test_monthly_active_estimate_within_two_percent(spark, odd_dir):
    r = activity.monthly_active_users_approx(spark, odd_dir).first()
    e = activity.with_event_ts(activity.read_raw(spark, odd_dir, "web_events")).where("event_ts IS NOT NULL")
    exact = e.agg(F.countDistinct("user_id").alias("u"), F.countDistinct("device_id").alias("d")).first()
    assert abs(r.est_users - exact.u) <= 0.02 * exact.u
    assert abs(r.est_devices - exact.d) <= 0.02 * exact.d


def test_points_quantiles_within_rank_tolerance(spark, odd_dir):
    fact = facts.fct_game_details_load(spark, odd_dir).where("m_pts IS NOT NULL")
    values: dict[int, list[int]] = {}
    for r in fact.select("dim_season", "m_pts").collect():
        values.setdefault(r.dim_season, []).append(r.m_pts)
    out = facts.player_points_quantiles_approx(spark, odd_dir).collect()
    assert {r.dim_season for r in out} == set(values)
    for r in out:
        vs = values[r.dim_season]
        assert r.n_rows == len(vs)
        for q, v in ((0.5, r.p50_pts), (0.9, r.p90_pts)):
            below = sum(x < v for x in vs) / len(vs)
            at_or_below = sum(x <= v for x in vs) / len(vs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (r.dim_season, q, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_or_cartesian_products(spark, small_dir):
    for df in [
        players.players_cumulative_backfill(spark, small_dir),
        players.players_scd_incremental(spark, small_dir),
        facts.fct_game_details_load(spark, small_dir),
        graph.graph_edges_load(spark, small_dir),
        activity.users_cumulated_backfill(spark, small_dir),
    ]:
        p = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in p, bad


def test_scd_backfill_shuffles_input_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = _plan(players.players_scd_backfill(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("Exchange hashpartitioning") == 1, p


def test_snapshot_read_prunes_partitions(spark, odd_dir, scratch):
    path = f"{scratch}/players"
    players.build_players_table(spark, odd_dir, path, through=2012)
    df = players.players_table(path).read(spark).where(F.col("current_season") == 2010)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(current_season" in p and "= 2010" in p


def test_scans_read_only_needed_columns(spark, small_dir):
    p = _plan(activity.daily_active_users(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint,event_time:string>" in p


def _static_plan(spark, df) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_headline_jobs_shuffle_as_designed(spark, small_dir):
    def exchanges(df):
        p = _static_plan(spark, df)
        reused = p.count("ReusedExchange")
        return p.count("Exchange hashpartitioning") - reused, reused

    # One collect per entity; the increment reuses it for both inputs of its join.
    assert exchanges(players.players_cumulative_backfill(spark, small_dir)) == (1, 0)
    assert exchanges(players.players_scd_incremental(spark, small_dir))[0] == 1
    assert exchanges(activity.users_cumulated_backfill(spark, small_dir)) == (1, 0)
    # Box scores: dedup (copies dropped map-side first), then the join with games by game.
    assert exchanges(facts.fct_game_details_load(spark, small_dir)) == (3, 0)
    # Pair edges: dedup, one shuffle by game feeding both sides of the self-join, the pair aggregate.
    assert exchanges(graph.graph_pair_edges(spark, small_dir)) == (3, 1)


def test_repeated_deliveries_are_dropped_before_the_shuffle(spark, small_dir):
    for df in (facts.fct_game_details_load(spark, small_dir), graph.graph_pair_edges(spark, small_dir),
               facts.game_details_dedup(spark, small_dir)):
        assert "WindowGroupLimit" in _static_plan(spark, df) and ", Partial" in _static_plan(spark, df)


def test_reports_read_only_what_they_need(spark, small_dir):
    # The highest scores need no player pairs, and the pair report shuffles its games once for both sides.
    assert "a_player_id" not in _static_plan(spark, graph.graph_max_points_by_name(spark, small_dir))
    plan = _static_plan(spark, activity.users_cumulated_step(spark, small_dir))
    assert "LessThan(event_time,2023-01-03)" in plan and "GreaterThanOrEqual(event_time,2023-01-02)" in plan
