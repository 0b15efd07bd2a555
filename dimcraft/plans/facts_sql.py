"""Reference SQL (DuckDB dialect) for the fact-table, games and teams jobs."""

from __future__ import annotations

from dimcraft.plans.players_sql import PLAYERS_SCD_AS_OF_2022

_DECIMAL = r"'[0-9]+(\.[0-9]+)?'"


def clock_minutes_sql(col: str) -> str:
    """Decimal minutes of ``MM:SS`` text, NULL when a used field is not a plain decimal number."""
    first, second = f"split_part({col}, ':', 1)", f"split_part({col}, ':', 2)"
    return (
        f"CAST(CASE WHEN regexp_full_match({first}, {_DECIMAL}) "
        f"AND (strpos({col}, ':') = 0 OR regexp_full_match({second}, {_DECIMAL})) "
        f"THEN CAST({first} AS DOUBLE) + CASE WHEN strpos({col}, ':') = 0 THEN 0 "
        f"ELSE CAST({second} AS DOUBLE) END / 60 END AS FLOAT)"
    )


def _flag(col: str, marker: str) -> str:
    return f"coalesce(strpos({col}, '{marker}') > 0, false)"


_FIRST_ROWS = """
games_1 AS (SELECT game_id, any_value(game_date_est) AS game_date_est, any_value(season) AS season,
                   any_value(home_team_id) AS home_team_id FROM games GROUP BY game_id),
ranked AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.game_id, d.team_id, d.player_id ORDER BY d.src_order) AS rn
  FROM game_details d WHERE d.game_id IN (SELECT game_id FROM games)
),
kept AS (SELECT r.*, g.game_date_est, g.season AS g_season, g.home_team_id FROM ranked r JOIN games_1 g USING (game_id)
         WHERE rn = 1)"""

_FACT_SELECT = f"""
  game_date_est AS game_date, g_season AS dim_season, team_id AS dim_team_id, player_id AS dim_player_id,
  player_name AS dim_player_name, team_id = home_team_id AS dim_playing_at_home,
  start_position AS dim_start_position, {_flag('comment', 'DNP')} AS dim_did_not_play,
  {_flag('comment', 'DND')} AS dim_did_not_dress, {_flag('comment', 'NWT')} AS dim_not_with_team,
  {clock_minutes_sql('min')} AS m_minutes, fgm AS m_fgm, fga AS m_fga, fg3a AS m_fg3a, fg3m AS m_fg3m,
  ftm AS m_ftm, fta AS m_fta, oreb AS m_oreb, dreb AS m_dreb, reb AS m_reb, ast AS m_ast, stl AS m_stl,
  blk AS m_blk, "TO" AS m_turnovers, pf AS m_pf, pts AS m_pts, plus_minus AS m_plus_minus"""

GAME_DETAIL_FACTS = f"WITH {_FIRST_ROWS}\nSELECT {_FACT_SELECT}\nFROM kept"

_FACTS_CTE = f"{_FIRST_ROWS},\nfct AS (SELECT {_FACT_SELECT} FROM kept)"

GAME_DETAIL_FACTS_WITH_GAME_ID = f"""
WITH {_FIRST_ROWS}
SELECT game_id, game_date_est AS game_date, g_season AS dim_season, team_id AS dim_team_id,
       player_id AS dim_player_id, player_name AS dim_player_name, {_flag('comment', 'DNP')} AS dim_did_not_play,
       {clock_minutes_sql('min')} AS m_minutes, pts AS m_pts, plus_minus AS m_plus_minus
FROM kept
"""

GAME_DETAIL_STREAM_FACTS = f"""
WITH {_FIRST_ROWS}
SELECT game_id, game_date_est AS game_date, g_season AS dim_season, team_id AS dim_team_id,
       player_id AS dim_player_id, {_flag('comment', 'DNP')} AS dim_did_not_play,
       {clock_minutes_sql('min')} AS m_minutes, pts AS m_pts
FROM kept
"""

FIRST_DELIVERED_GAME_DETAILS = """
SELECT game_id, team_id, player_id, player_name, comment, min, pts, src_order
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY src_order) AS rn
      FROM game_details)
WHERE rn = 1
"""

COMMENT_MARKER_FLAGS = f"""
SELECT comment, {_flag('comment', 'DNP')} AS did_not_play, {_flag('comment', 'DND')} AS did_not_dress,
       {_flag('comment', 'NWT')} AS not_with_team, count(*) AS n_rows
FROM game_details GROUP BY comment
"""

CLOCK_TEXT_MINUTES = f"""
SELECT min, {clock_minutes_sql('min')} AS minutes, count(*) AS n_rows FROM game_details GROUP BY min
"""

FACT_KEY_COLLISIONS = f"""
WITH {_FACTS_CTE}
SELECT game_date, dim_team_id, dim_player_id, count(*) AS n_rows FROM fct
GROUP BY game_date, dim_team_id, dim_player_id
HAVING count(*) > 1 OR game_date IS NULL OR dim_team_id IS NULL OR dim_player_id IS NULL
"""

START_POSITION_VIOLATIONS = """
SELECT start_position, count(*) AS n_rows FROM game_details
WHERE start_position IS NOT NULL AND start_position NOT IN ('G', 'F', 'C') GROUP BY start_position
"""

GAME_DETAILS_RULE_COUNTS = """
WITH d AS (SELECT DISTINCT * FROM game_details),
keys AS (SELECT game_id, team_id, player_id, count(*) AS n FROM d GROUP BY ALL)
SELECT 'exact_repeat' AS rule, (SELECT count(*) FROM game_details) - (SELECT count(*) FROM d) AS n_rows
UNION ALL SELECT 'restated_key', (SELECT count(*) FROM keys WHERE n > 1)
UNION ALL SELECT 'orphan_game', (SELECT count(*) FROM game_details WHERE game_id NOT IN (SELECT game_id FROM games))
UNION ALL SELECT 'bad_minutes',
  (SELECT count(*) FROM game_details WHERE min IS NOT NULL AND NOT regexp_full_match(min, '[0-9]+(:[0-9]{2})?'))
UNION ALL SELECT 'bad_position', (SELECT count(*) FROM game_details
  WHERE start_position IS NOT NULL AND start_position NOT IN ('G', 'F', 'C'))
UNION ALL SELECT 'null_player_name', (SELECT count(*) FROM game_details WHERE player_name IS NULL)
UNION ALL SELECT 'dnp_with_points', (SELECT count(*) FROM game_details
  WHERE strpos(comment, 'DNP') > 0 AND pts IS NOT NULL)
"""

GAMES_RULE_COUNTS = """
WITH d AS (SELECT DISTINCT * FROM games),
team_ids AS (SELECT DISTINCT team_id FROM teams)
SELECT 'exact_repeat' AS rule, (SELECT count(*) FROM games) - (SELECT count(*) FROM d) AS n_rows
UNION ALL SELECT 'conflicting_game_id',
  (SELECT count(*) FROM (SELECT game_id FROM d GROUP BY game_id HAVING count(*) > 1))
UNION ALL SELECT 'null_result', (SELECT count(*) FROM d WHERE home_team_wins IS NULL)
UNION ALL SELECT 'result_mismatch', (SELECT count(*) FROM d WHERE home_team_wins IS NOT NULL
  AND pts_home IS NOT NULL AND pts_away IS NOT NULL AND (home_team_wins = 1) <> (pts_home > pts_away))
UNION ALL SELECT 'same_team', (SELECT count(*) FROM d WHERE home_team_id = visitor_team_id)
UNION ALL SELECT 'unknown_team', (SELECT count(*) FROM d
  WHERE home_team_id NOT IN (SELECT team_id FROM team_ids) OR visitor_team_id NOT IN (SELECT team_id FROM team_ids))
"""

TEAM_SEASON_WIN_LOSS = """
WITH g AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL),
r AS (
  SELECT season, CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END AS team_id,
         1 AS w, 0 AS l, CASE WHEN home_team_wins = 1 THEN 1 ELSE 0 END AS hw FROM g
  UNION ALL
  SELECT season, CASE WHEN home_team_wins = 1 THEN visitor_team_id ELSE home_team_id END, 0, 1, 0 FROM g
)
SELECT season, team_id, CAST(sum(w) AS BIGINT) AS wins, CAST(sum(l) AS BIGINT) AS losses,
       CAST(sum(hw) AS BIGINT) AS home_wins
FROM r GROUP BY season, team_id
"""

PLAYER_SEASON_BOX_TOTALS = f"""
WITH {_FACTS_CTE}
SELECT dim_season, dim_player_id, count(*) AS n_games,
       count(*) FILTER (WHERE NOT (dim_did_not_play OR dim_did_not_dress OR dim_not_with_team)) AS games_played,
       CAST(coalesce(sum(m_pts), 0) AS BIGINT) AS total_pts,
       coalesce(sum(CAST(m_minutes AS DOUBLE)), 0) AS total_minutes,
       count(*) FILTER (WHERE dim_playing_at_home) AS home_games
FROM fct GROUP BY dim_season, dim_player_id
"""

PLAYER_ABSENCES = f"""
WITH {_FACTS_CTE}
SELECT dim_player_id, max(dim_player_name) AS dim_player_name, count(*) AS num_games,
       count(*) FILTER (WHERE dim_did_not_play) AS did_not_play,
       count(*) FILTER (WHERE dim_did_not_dress) AS did_not_dress,
       count(*) FILTER (WHERE dim_not_with_team) AS not_with_team,
       count(*) FILTER (WHERE dim_did_not_play OR dim_did_not_dress OR dim_not_with_team) AS absent_rows,
       CAST(count(*) FILTER (WHERE dim_did_not_play OR dim_did_not_dress OR dim_not_with_team) AS DOUBLE)
         / count(*) AS absent_pct
FROM fct GROUP BY dim_player_id
"""

SEASON_GAMES_VS_BOX_SCORES = f"""
WITH {_FACTS_CTE},
ps AS (SELECT DISTINCT player_name, season, gp FROM player_seasons),
box AS (SELECT dim_player_name, dim_season, count(*) AS n FROM fct
        WHERE NOT (dim_did_not_play OR dim_did_not_dress OR dim_not_with_team) GROUP BY ALL)
SELECT ps.player_name, ps.season, ps.gp, CAST(coalesce(box.n, 0) AS BIGINT) AS box_games,
       CAST(ps.gp - coalesce(box.n, 0) AS BIGINT) AS gp_diff
FROM ps LEFT JOIN box ON box.dim_player_name = ps.player_name AND box.dim_season = ps.season
"""

FIRST_TEAM_VERSIONS = """
SELECT team_id, abbreviation, nickname, city, arena, yearfounded, src_order, n_source_rows
FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY src_order) AS rn,
             count(*) OVER (PARTITION BY team_id) AS n_source_rows FROM teams)
WHERE rn = 1
"""

TEAM_SEASON_POINTS_BY_CLASS = f"""
WITH {_FACTS_CTE},
mix AS (
  SELECT f.dim_season, f.dim_team_id, h.scoring_class, count(DISTINCT f.dim_player_id) AS n_players,
         count(*) AS n_player_games, CAST(coalesce(sum(f.m_pts), 0) AS BIGINT) AS total_pts
  FROM fct f LEFT JOIN ({PLAYERS_SCD_AS_OF_2022}) h
    ON h.player_name = f.dim_player_name AND f.dim_season BETWEEN h.start_season AND h.end_season
  GROUP BY f.dim_season, f.dim_team_id, h.scoring_class
)
SELECT m.dim_season, m.dim_team_id, m.scoring_class, t.abbreviation, m.n_players, m.n_player_games, m.total_pts,
       m.total_pts / nullif(CAST(sum(m.total_pts) OVER (PARTITION BY m.dim_season, m.dim_team_id) AS DOUBLE), 0) AS pts_share
FROM mix m LEFT JOIN ({FIRST_TEAM_VERSIONS}) t ON t.team_id = m.dim_team_id
"""
