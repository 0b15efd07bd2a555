"""Hot keys: one account holding a third of all web events, and a team in most games.

The tables are generated for the test (made-up users, urls and games); results are
checked against the reference SQL, and the plans must combine the hot key map-side.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from compare import assert_matches_sql

from dimcraft.plans import activity, activity_sql, facts, facts_sql


def _write(folder: str, name: str, rows: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows), f"{folder}/{name}.parquet")


def skewed_events(folder: str, n: int = 6000, seed: int = 5) -> None:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        user = 1 if hot else (None if i % 17 == 0 else rnd.randint(2, 400))
        t = dt.datetime(2023, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 31 * 86400 - 1))
        text = t.strftime("%Y-%m-%d %H:%M:%S") if i % 11 else t.strftime("%Y-%m-%dT%H:%M:%S.%f")
        if i % 97 == 0:
            text = "not a time"
        rows.append({"url": f"/p/{i % 50}", "referrer": None, "user_id": user, "device_id": rnd.randint(1, 90),
                     "host": "example.test", "event_time": text})
    rows += rows[:40]  # rows sent twice
    schema = pa.schema([("url", pa.string()), ("referrer", pa.string()), ("user_id", pa.int64()),
                        ("device_id", pa.int64()), ("host", pa.string()), ("event_time", pa.string())])
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/web_events.parquet")


def skewed_games(folder: str, n_games: int = 300, seed: int = 9) -> None:
    rnd = random.Random(seed)
    games, details = [], []
    order = 0
    for g in range(n_games):
        home = 7 if g % 5 else rnd.randint(1, 6)
        away = rnd.choice([t for t in range(1, 7) if t != home])
        day = dt.date(2022, 10, 20) + dt.timedelta(days=g // 3)
        games.append({"game_id": g, "game_date_est": day, "game_status_text": "Final", "season": 2022,
                      "home_team_id": home, "visitor_team_id": away, "pts_home": 100, "pts_away": 90,
                      "home_team_wins": 1})
        for team in (home, away):
            for p in range(5):
                order += 1
                pid = team * 100 + p
                row = {"game_id": g, "team_id": team, "team_abbreviation": f"T{team}", "team_city": "C",
                       "player_id": pid, "player_name": f"P{pid}", "nickname": None,
                       "start_position": "G" if p == 0 else None, "comment": "DNP - Rest" if p == 4 else None,
                       "min": None if p == 4 else f"{20 + p}:{p * 10:02d}", "pts": None if p == 4 else p * 3}
                details.append({**row, "src_order": order})
    d_schema = pa.schema(
        [("game_id", pa.int64()), ("team_id", pa.int32()), ("team_abbreviation", pa.string()),
         ("team_city", pa.string()), ("player_id", pa.int32()), ("player_name", pa.string()),
         ("nickname", pa.string()), ("start_position", pa.string()), ("comment", pa.string()), ("min", pa.string())]
        + [(c, pa.int32()) for c in ["fgm", "fga"]] + [("fg_pct", pa.float64())]
        + [(c, pa.int32()) for c in ["fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk",
                                     "TO", "pf", "pts", "plus_minus"]]
        + [("src_order", pa.int64())]
    )
    g_schema = pa.schema([("game_id", pa.int64()), ("game_date_est", pa.date32()), ("game_status_text", pa.string()),
                          ("season", pa.int32()), ("home_team_id", pa.int32()), ("visitor_team_id", pa.int32()),
                          ("pts_home", pa.int32()), ("pts_away", pa.int32()), ("home_team_wins", pa.int32())])
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(games, schema=g_schema), f"{folder}/games.parquet")
    pq.write_table(pa.Table.from_pylist(details, schema=d_schema), f"{folder}/game_details.parquet")


def test_hot_user_results_match_reference_sql(spark, scratch):
    skewed_events(scratch)
    assert_matches_sql(activity.daily_active_user_counts(spark, scratch), scratch,
                       activity_sql.DAILY_USER_AND_EVENT_COUNTS)
    assert_matches_sql(activity.users_cumulated_backfill(spark, scratch), scratch,
                       activity_sql.USERS_CUMULATED_THROUGH_JAN_31)
    assert_matches_sql(activity.user_active_days_month(spark, scratch), scratch, activity_sql.USER_MONTH_ACTIVITY)


def test_hot_user_is_combined_before_the_shuffle(spark, scratch):
    skewed_events(scratch)
    for df in (activity.daily_active_user_counts(spark, scratch), activity.users_cumulated_backfill(spark, scratch)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        first_exchange = plan.rfind("Exchange hashpartitioning")
        below = plan[first_exchange:]
        assert "partial_" in below, plan


def test_hot_team_results_match_reference_sql(spark, scratch):
    skewed_games(scratch)
    assert_matches_sql(facts.team_season_records(spark, scratch), scratch, facts_sql.TEAM_SEASON_WIN_LOSS)
    assert_matches_sql(facts.fct_game_details_load(spark, scratch), scratch, facts_sql.GAME_DETAIL_FACTS)
    assert_matches_sql(facts.player_season_box_totals(spark, scratch), scratch, facts_sql.PLAYER_SEASON_BOX_TOTALS)
