"""Reference SQL (DuckDB dialect) for the version history of box scores."""

from __future__ import annotations

from dimcraft.sources.raw import SCHEMAS

_CONTENT = ", ".join(f'"{c}"' for c in SCHEMAS["game_details"].names if c != "src_order")

BOX_SCORE_VERSIONS = f"""
WITH changed AS (
  SELECT * FROM (SELECT DISTINCT * FROM game_details)
  WINDOW line AS (PARTITION BY game_id, team_id, player_id ORDER BY src_order)
  QUALIFY row({_CONTENT}) IS DISTINCT FROM lag(row({_CONTENT})) OVER line
)
SELECT game_id, team_id, player_id, src_order AS known_from,
       lead(src_order) OVER (PARTITION BY game_id, team_id, player_id ORDER BY src_order) AS known_to, season, min, pts
FROM changed LEFT JOIN (SELECT DISTINCT game_id, season FROM games) USING (game_id)
"""
