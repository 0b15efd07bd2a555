"""Enum-domain checks on built tables (Parquet has no enum types, so the domain is a job)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.functions.bands import QUALITY_LABELS, SCORING_LABELS
from dimcraft.operators import checks
from dimcraft.plans import actors, players


def class_violations(players_table: DataFrame, actors_table: DataFrame) -> DataFrame:
    """Tier values outside their labels in the players and actors tables."""
    p = checks.domain_violations(players_table, "scoring_class", SCORING_LABELS).select(
        F.lit("players").alias("table_name"), F.lit("scoring_class").alias("column_name"),
        F.col("scoring_class").alias("value"), "n_rows",
    )
    a = checks.domain_violations(actors_table, "quality_class", QUALITY_LABELS).select(
        F.lit("actors").alias("table_name"), F.lit("quality_class").alias("column_name"),
        F.col("quality_class").alias("value"), "n_rows",
    )
    return p.unionByName(a)


def class_domain_check(spark: SparkSession, source_dir: str, fail: bool = False) -> DataFrame:
    """Check the tier columns of freshly built players and actors tables; raise on violations if ``fail``."""
    report = class_violations(
        players.players_cumulative_backfill(spark, source_dir),
        actors.actors_cumulative_backfill(spark, source_dir),
    )
    return checks.enforce(report, fail, "class domain")
