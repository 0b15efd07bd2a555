"""Reference SQL (DuckDB dialect) for the report of a warehouse build."""

from __future__ import annotations

from dimcraft.plans import activity_sql, actors_sql, facts_sql, graph_sql, players_sql

_TABLES = [
    ("players", players_sql.PLAYERS_SNAPSHOTS_THROUGH_2022, "player_name, current_season"),
    ("players_scd", players_sql.PLAYERS_SCD_AS_OF_2022, "player_name, start_season"),
    ("actors", actors_sql.ACTORS_SNAPSHOTS_THROUGH_2021, "actor_id, current_year"),
    ("actors_history_scd", actors_sql.ACTORS_SCD_AS_OF_2021, "actor_id, start_date"),
    ("fct_game_details", facts_sql.GAME_DETAIL_FACTS, "game_date, dim_team_id, dim_player_id"),
    ("users_cumulated", activity_sql.USERS_CUMULATED_THROUGH_JAN_31, "user_id, date"),
    ("vertices", graph_sql.ALL_VERTICES, "identifier, type"),
    ("edges", graph_sql.ALL_EDGES, "subject_identifier, subject_type, object_identifier, object_type, edge_type"),
]

WAREHOUSE_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, "
    f"count(*) FILTER (n > 1) AS n_repeated_keys FROM (SELECT count(*) AS n FROM ({sql}) GROUP BY {keys})"
    for name, sql, keys in _TABLES
)
