"""Reference SQL (DuckDB dialect) for the players jobs, over raw tables registered as views.

These state each result a second way, for tests: snapshots come from a range
join of every (player, season) pair with the facts up to it instead of a sorted
history array, and type-2 runs from a difference of row numbers instead of a
running sum of change flags.
"""

from __future__ import annotations


def _state_ctes(through: int) -> str:
    """CTEs ``facts``, ``grid`` (player x season from first season to ``through``) and
    ``snaps`` (scoring_class, is_active, years_since_last_active per grid row)."""
    return f"""
facts AS (SELECT DISTINCT * FROM player_seasons WHERE season <= {through}),
firsts AS (SELECT player_name, min(season) AS first_season FROM facts GROUP BY player_name),
grid AS (
  SELECT player_name, CAST(unnest(range(first_season, {through} + 1)) AS INTEGER) AS current_season FROM firsts
),
state AS (
  SELECT g.player_name, g.current_season, max(f.season) AS last_season,
         arg_max_null(f.pts, f.season) AS last_pts
  FROM grid g JOIN facts f ON f.player_name = g.player_name AND f.season <= g.current_season
  GROUP BY g.player_name, g.current_season
),
snaps AS (
  SELECT player_name, current_season,
         CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good'
              WHEN last_pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
         last_season = current_season AS is_active,
         CAST(current_season - last_season AS INTEGER) AS years_since_last_active,
         last_season
  FROM state
)"""


def _snapshots_sql(through: int, where: str = "TRUE") -> str:
    return f"""
WITH {_state_ctes(through)},
hist AS (
  SELECT g.player_name, g.current_season, f.*  EXCLUDE (player_name)
  FROM grid g JOIN facts f ON f.player_name = g.player_name AND f.season <= g.current_season
  WHERE {where.replace('current_season', 'g.current_season')}
),
agg AS (
  SELECT player_name, current_season,
         arg_max(height, season) AS height, arg_max(college, season) AS college,
         arg_max(country, season) AS country, arg_max(draft_year, season) AS draft_year,
         arg_max(draft_round, season) AS draft_round, arg_max(draft_number, season) AS draft_number,
         list({{'season': season, 'gp': gp, 'pts': pts, 'reb': reb, 'ast': ast}} ORDER BY season) AS seasons_stats
  FROM hist GROUP BY player_name, current_season
)
SELECT a.player_name, a.height, a.college, a.country, a.draft_year, a.draft_round, a.draft_number,
       a.seasons_stats, s.scoring_class, s.years_since_last_active, s.is_active, a.current_season
FROM agg a JOIN snaps s USING (player_name, current_season)
"""


def _scd_version_sql(as_of: int) -> str:
    """Runs of (scoring_class, is_active) per player as of ``as_of`` (islands by row-number difference)."""
    return f"""
WITH {_state_ctes(as_of)},
marked AS (
  SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY current_season)
          - row_number() OVER (PARTITION BY player_name, scoring_class, is_active ORDER BY current_season) AS grp
  FROM snaps
)
SELECT player_name, scoring_class, is_active, min(current_season) AS start_season,
       max(current_season) AS end_season, {as_of} AS current_season
FROM marked GROUP BY player_name, scoring_class, is_active, grp
"""


PLAYERS_SNAPSHOTS_THROUGH_2022 = _snapshots_sql(2022)

PLAYERS_SNAPSHOT_2010 = _snapshots_sql(2010, "current_season = 2010")

PLAYER_SEASON_SCORING_CLASS = """
SELECT DISTINCT player_name, season, pts,
       CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END
         AS scoring_class
FROM player_seasons
"""

PLAYER_ACTIVITY_RECENCY = f"""
WITH {_state_ctes(2022)}
SELECT player_name, current_season AS season, is_active, years_since_last_active,
       CAST(last_season AS INTEGER) AS last_active_season
FROM snaps
"""

PLAYER_HISTORY_ITEMS_2022 = """
SELECT DISTINCT player_name, season, gp, pts, reb, ast FROM player_seasons WHERE season <= 2022
"""

PLAYERS_STATE_AT_2015 = f"""
WITH {_state_ctes(2015)},
hist AS (SELECT player_name, count(*) AS n, max(season) AS last_season FROM facts GROUP BY player_name)
SELECT s.player_name, s.scoring_class, s.is_active, s.years_since_last_active,
       CAST(h.n AS INTEGER) AS n_seasons, h.last_season, s.current_season
FROM snaps s JOIN hist h USING (player_name) WHERE s.current_season = 2015
"""

PLAYERS_POINTS_IMPROVEMENT = """
WITH facts AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2022),
ends AS (
  SELECT player_name, CAST(arg_min_null(pts, season) AS DOUBLE) AS first_pts,
         CAST(arg_max_null(pts, season) AS DOUBLE) AS last_pts
  FROM facts GROUP BY player_name
)
SELECT player_name, last_pts / CASE WHEN first_pts = 0 THEN 1 ELSE first_pts END AS improvement
FROM ends ORDER BY improvement DESC NULLS FIRST
"""

PLAYERS_CAREER_TOTALS = """
WITH facts AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2022)
SELECT player_name, min(season) AS first_season, max(season) AS last_season,
       CAST(count(*) AS INTEGER) AS n_seasons, CAST(sum(gp) AS BIGINT) AS total_gp,
       sum(CAST(gp AS DOUBLE) * CAST(pts AS DOUBLE)) AS total_points,
       CASE WHEN arg_max_null(pts, season) > 20 THEN 'star' WHEN arg_max_null(pts, season) > 15 THEN 'good'
            WHEN arg_max_null(pts, season) > 10 THEN 'average' ELSE 'bad' END AS scoring_class
FROM facts GROUP BY player_name
"""

PLAYER_SEASONS_KEY_VIOLATIONS = """
WITH per_row AS (SELECT *, count(*) AS n FROM player_seasons GROUP BY ALL)
SELECT player_name, season, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM per_row GROUP BY player_name, season
HAVING sum(n) > 1 OR player_name IS NULL OR season IS NULL
"""

PLAYER_SEASONS_KEYED_ROWS = """
SELECT DISTINCT * FROM player_seasons WHERE player_name IS NOT NULL AND season IS NOT NULL
"""

PLAYERS_SCD_CHANGE_FLAGS_2021 = f"""
WITH {_state_ctes(2021)}
SELECT player_name, current_season, scoring_class, is_active,
       lag(scoring_class) OVER w AS previous_scoring_class, lag(is_active) OVER w AS previous_is_active,
       CASE WHEN lag(current_season) OVER w IS NULL THEN 0
            WHEN scoring_class IS DISTINCT FROM lag(scoring_class) OVER w
              OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1 ELSE 0 END AS change_indicator
FROM snaps WINDOW w AS (PARTITION BY player_name ORDER BY current_season)
"""

PLAYERS_SCD_STREAKS_2021 = f"""
WITH flags AS ({PLAYERS_SCD_CHANGE_FLAGS_2021})
SELECT player_name, current_season, scoring_class, is_active,
       CAST(sum(change_indicator) OVER (PARTITION BY player_name ORDER BY current_season) AS BIGINT)
         AS streak_identifier
FROM flags
"""

PLAYERS_SCD_AS_OF_2021 = _scd_version_sql(2021)

PLAYERS_SCD_AS_OF_2022 = _scd_version_sql(2022)

PLAYERS_SCD_2021_OPEN_FLAG = f"""
SELECT player_name, scoring_class, is_active, start_season, end_season, end_season = current_season AS is_open
FROM ({PLAYERS_SCD_AS_OF_2021})
"""

_OPEN_2021_AND_SNAPSHOT_2022 = f"""
WITH open_rows AS (SELECT * FROM ({PLAYERS_SCD_AS_OF_2021}) WHERE end_season = 2021),
{_state_ctes(2022)},
snap AS (SELECT * FROM snaps WHERE current_season = 2022)
"""

PLAYERS_SCD_UNCHANGED_2022 = _OPEN_2021_AND_SNAPSHOT_2022 + """
SELECT o.player_name, o.scoring_class, o.is_active, o.start_season, 2022 AS end_season
FROM open_rows o JOIN snap s ON s.player_name = o.player_name
WHERE o.scoring_class IS NOT DISTINCT FROM s.scoring_class AND o.is_active IS NOT DISTINCT FROM s.is_active
"""

PLAYERS_SCD_CHANGED_2022 = _OPEN_2021_AND_SNAPSHOT_2022 + """
SELECT o.player_name, o.scoring_class, o.is_active, o.start_season, o.end_season
FROM open_rows o JOIN snap s ON s.player_name = o.player_name
WHERE o.scoring_class IS DISTINCT FROM s.scoring_class OR o.is_active IS DISTINCT FROM s.is_active
UNION ALL
SELECT s.player_name, s.scoring_class, s.is_active, 2022, 2022
FROM open_rows o JOIN snap s ON s.player_name = o.player_name
WHERE o.scoring_class IS DISTINCT FROM s.scoring_class OR o.is_active IS DISTINCT FROM s.is_active
"""

PLAYERS_SCD_NEW_2022 = _OPEN_2021_AND_SNAPSHOT_2022 + """
SELECT s.player_name, s.scoring_class, s.is_active, 2022 AS start_season, 2022 AS end_season
FROM snap s WHERE s.player_name NOT IN (SELECT player_name FROM open_rows)
"""

PLAYER_SEASON_CLASS_FROM_SCD_2022 = f"""
WITH v AS ({PLAYERS_SCD_AS_OF_2022}),
f AS (SELECT DISTINCT player_name, season FROM player_seasons)
SELECT f.player_name, f.season, v.scoring_class, v.is_active, v.start_season
FROM f JOIN v ON v.player_name = f.player_name AND f.season BETWEEN v.start_season AND v.end_season
"""

PLAYERS_CLASS_DOMAIN_VIOLATIONS = f"""
WITH {_state_ctes(2022)}
SELECT 'players' AS table_name, 'scoring_class' AS column_name, scoring_class AS value, count(*) AS n_rows
FROM snaps WHERE scoring_class NOT IN ('star', 'good', 'average', 'bad') GROUP BY scoring_class
"""

PLAYER_TIER_TRANSITIONS = f"""
WITH {_state_ctes(2022)},
moves AS (
  SELECT current_season AS season,
         lag(scoring_class) OVER (PARTITION BY player_name ORDER BY current_season) AS from_class,
         scoring_class AS to_class
  FROM snaps
)
SELECT season, from_class, to_class, count(*) AS n_players FROM moves WHERE from_class IS NOT NULL
GROUP BY season, from_class, to_class
"""

PLAYER_CLASS_AT_EVERY_SEASON = f"""
SELECT r.player_name, CAST(r.season AS INTEGER) AS season, h.scoring_class, h.is_active, h.start_season, h.end_season
FROM (SELECT DISTINCT player_name, unnest(range(1996, 2023)) AS season FROM player_seasons) r
LEFT JOIN ({PLAYERS_SCD_AS_OF_2022}) h
  ON h.player_name = r.player_name AND r.season BETWEEN h.start_season AND h.end_season
"""

_SCD_2022_WITHOUT_2010 = PLAYERS_SCD_AS_OF_2022.replace(
    "FROM player_seasons WHERE", "FROM player_seasons WHERE season <> 2010 AND"
)

PLAYERS_SCD_CHANGED_BY_SEASON_2010 = f"""
WITH old AS ({_SCD_2022_WITHOUT_2010}), new AS ({PLAYERS_SCD_AS_OF_2022})
SELECT player_name, start_season, change, end_season, scoring_class, is_active
FROM (SELECT *, 'removed' AS change FROM (FROM old EXCEPT FROM new)
      UNION ALL SELECT *, 'added' FROM (FROM new EXCEPT FROM old))
"""
