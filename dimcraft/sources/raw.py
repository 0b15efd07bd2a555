"""Declared schemas of the six raw inputs and a reader that applies them.

Reading with a declared schema (instead of trusting the file footer) pins the
column types the jobs rely on and fails fast if a delivery drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_F = T.FloatType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "player_seasons": _schema(
        ("player_name", _S), ("age", _I), ("height", _S), ("weight", _I), ("college", _S),
        ("country", _S), ("draft_year", _S), ("draft_round", _S), ("draft_number", _S),
        ("gp", _I), ("pts", _F), ("reb", _F), ("ast", _F), ("ts_pct", _D), ("season", _I),
    ),
    "actor_films": _schema(
        ("actor", _S), ("actorid", _S), ("film", _S), ("year", _I), ("votes", _I),
        ("rating", _F), ("filmid", _S),
    ),
    "games": _schema(
        ("game_id", _L), ("game_date_est", T.DateType()), ("game_status_text", _S),
        ("season", _I), ("home_team_id", _I), ("visitor_team_id", _I), ("pts_home", _I),
        ("pts_away", _I), ("home_team_wins", _I),
    ),
    "game_details": _schema(
        ("game_id", _L), ("team_id", _I), ("team_abbreviation", _S), ("team_city", _S),
        ("player_id", _I), ("player_name", _S), ("nickname", _S), ("start_position", _S),
        ("comment", _S), ("min", _S), ("fgm", _I), ("fga", _I), ("fg_pct", _D), ("fg3m", _I),
        ("fg3a", _I), ("ftm", _I), ("fta", _I), ("oreb", _I), ("dreb", _I), ("reb", _I),
        ("ast", _I), ("stl", _I), ("blk", _I), ("TO", _I), ("pf", _I), ("pts", _I),
        ("plus_minus", _I), ("src_order", _L),
    ),
    "teams": _schema(
        ("team_id", _I), ("abbreviation", _S), ("nickname", _S), ("city", _S), ("arena", _S),
        ("yearfounded", _I), ("src_order", _L),
    ),
    "web_events": _schema(
        ("url", _S), ("referrer", _S), ("user_id", _L), ("device_id", _L), ("host", _S),
        ("event_time", _S),
    ),
}


def table_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside ``source_dir`` (one Parquet file or folder)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw input ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
