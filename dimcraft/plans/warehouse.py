"""The whole warehouse in one run: eight tables built, checked and published together.

A run writes all tables into a folder of its own. Only when every one is complete and
checked does it add one row to the list of published builds, which is a single atomic
commit. Readers take the tables of the newest listed build, so they never see half a run,
and a failed run changes nothing for them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimcraft.operators.checks import CheckFailed
from dimcraft.operators.graph import EDGE_COLUMNS, EDGE_KEY, VERTEX_COLUMNS
from dimcraft.plans import activity, actors, facts, graph, players
from dimcraft.sources.raw import read_raw
from dimcraft.sources.tables import PartitionedTable, new_run_dir, work_dir

KEYS = {
    "players": ["player_name", "current_season"],
    "players_scd": ["player_name", "start_season"],
    "actors": ["actor_id", "current_year"],
    "actors_history_scd": ["actor_id", "start_date"],
    "fct_game_details": ["game_date", "dim_team_id", "dim_player_id"],
    "users_cumulated": ["user_id", "date"],
    "vertices": ["identifier", "type"],
    "edges": EDGE_KEY,
}
#: Tables whose repeated keys are reported but don't stop publication.
MAY_REPEAT = ["fct_game_details"]
BUILDS = "number long, build string"


def text_columns(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


def tables_in(folder: str) -> dict[str, PartitionedTable]:
    """The tables of one build, by name."""
    return {
        "players": players.players_table(f"{folder}/players"),
        "players_scd": players.players_scd_table(f"{folder}/players_scd"),
        "actors": actors.actors_table(f"{folder}/actors"),
        "actors_history_scd": actors.actors_scd_table(f"{folder}/actors_history_scd"),
        "fct_game_details": facts.fact_table(f"{folder}/fct_game_details"),
        "users_cumulated": activity.users_cumulated_table(f"{folder}/users_cumulated"),
        # Of three kinds each, so every task can write its own file of each without another shuffle.
        "vertices": PartitionedTable(f"{folder}/vertices", ["type"], text_columns(VERTEX_COLUMNS), rebalance=False),
        "edges": PartitionedTable(f"{folder}/edges", ["edge_type"], text_columns(EDGE_COLUMNS), rebalance=False),
    }


def build_tables(spark: SparkSession, source_dir: str, folder: str) -> dict[str, PartitionedTable]:
    """Write all tables, and the web events whose time can't be read, under ``folder``."""
    tables = tables_in(folder)
    for table in tables.values():
        table.create(spark)  # an input without rows still gives a table
    path = {name: table.path for name, table in tables.items()}
    players.build_players_table(spark, source_dir, path["players"])
    players.write_players_scd_version(spark, path["players"], path["players_scd"], players.LAST_SEASON)
    actors.build_actors_table(spark, source_dir, path["actors"])
    actors.write_actors_scd_version(spark, path["actors"], path["actors_history_scd"], actors.LAST_YEAR)
    details, games = read_raw(spark, source_dir, "game_details"), read_raw(spark, source_dir, "games")
    tables["fct_game_details"].write(facts.build_fact(details, games, extra=("game_id", "src_order")))
    activity.build_users_cumulated(
        spark, source_dir, path["users_cumulated"], quarantine_path=f"{folder}/web_events_quarantine"
    )
    tables["vertices"].write(graph.all_vertices(spark, source_dir))
    tables["edges"].write(graph.all_edges(spark, source_dir))
    return tables


def table_report(name: str, table: DataFrame, keys: list[str]) -> DataFrame:
    """One row: the table's rows, and its key values that more than one row holds."""
    return table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.lit(name).alias("table_name"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("n_repeated_keys"),
    )


def published_builds(spark: SparkSession, root: str) -> DataFrame:
    """The list of published builds, empty before the first."""
    try:
        return spark.read.schema(BUILDS).parquet(f"{root}/published")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], BUILDS)


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest published build."""
    newest = published_builds(spark, root).agg(F.max(F.struct("number", "build"))["build"]).first()[0]
    if newest is None:
        raise LookupError(f"no build is published under {root}")
    return tables_in(f"{root}/{newest}")[name].read(spark)


def build_warehouse(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Build, check and publish all tables under ``root``; returns the report, one row per table.

    Earlier builds stay where they are, unlisted tables of failed runs too; remove them with the
    store's own retention rules.
    """
    work_dir(spark)
    build = f"build-{uuid.uuid4().hex[:12]}"
    tables = build_tables(spark, source_dir, f"{root}/{build}")
    reports = [table_report(name, table.read(spark), KEYS[name]) for name, table in tables.items()]
    report = reduce(DataFrame.unionByName, reports).checkpoint()
    bad = report.where((F.col("n_repeated_keys") > 0) & ~F.col("table_name").isin(MAY_REPEAT)).collect()
    if bad:
        raise CheckFailed(f"not published, keys repeat: {bad}")
    number = (published_builds(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, build)], BUILDS).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return report


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the warehouse in a fresh folder and report what was written."""
    return build_warehouse(spark, source_dir, new_run_dir(spark, "warehouse"))
