"""Every delivered version of each box-score line, with the span of deliveries in which it was current.

``src_order`` is the delivery sequence. A line is one player's row of a game; a later delivery that
changes anything in it starts a new version and closes the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimcraft.plans.facts import DETAIL_KEY, unique_games
from dimcraft.sources.raw import SCHEMAS, read_raw
from dimcraft.sources.tables import PartitionedTable, work_dir

CONTENT = [c for c in SCHEMAS["game_details"].names if c != "src_order"]
VERSIONS = T.StructType([
    *[SCHEMAS["game_details"][c] for c in CONTENT], T.StructField("known_from", T.LongType()),
    T.StructField("known_to", T.LongType()), T.StructField("season", T.IntegerType()),
])


def versions_of(rows: DataFrame) -> DataFrame:
    """Versions from rows with the box-score columns, ``known_from`` (the delivery) and ``season``.

    Rows of one delivery are copies and count once, dropped before any shuffle by line. A row that equals the line's
    previous one starts no version.
    """
    in_order = Window.partitionBy(*DETAIL_KEY).orderBy("known_from")
    content = F.struct(*CONTENT)
    changed = rows.dropDuplicates(["known_from"]).withColumn("_before", F.lag(content).over(in_order)).where(~content.eqNullSafe(F.col("_before")))
    return changed.select(*CONTENT, "known_from", F.lead("known_from").over(in_order).alias("known_to"), "season")


def delivered_lines(details: DataFrame, games: DataFrame) -> DataFrame:
    """Box-score rows with their game's season (NULL if the game is unknown)."""
    seasons = unique_games(games).select("game_id", "season")
    return details.withColumnRenamed("src_order", "known_from").join(seasons, "game_id", "left")


def version_table(path: str) -> PartitionedTable:
    return PartitionedTable(path, ["season"], VERSIONS)


def merge_versions(spark: SparkSession, path: str, delivery: DataFrame, games: DataFrame) -> None:
    """Add a delivery to the stored version history.

    Only the delivered lines get new versions, and only the versions that they replace are closed. The
    seasons of these lines are rewritten. A repeated delivery changes nothing.
    """
    work_dir(spark)
    table = version_table(path)
    table.create(spark)
    new = delivered_lines(delivery, games).checkpoint()
    stored = table.read_touched(spark, new)
    lines = new.select(*DETAIL_KEY).distinct()
    renewed = versions_of(stored.join(lines, DETAIL_KEY, "left_semi").drop("known_to").unionByName(new))
    table.write(stored.join(lines, DETAIL_KEY, "left_anti").unionByName(renewed).checkpoint())


def season_points_as_known(history: DataFrame, at: int) -> DataFrame:
    """Each player's total points per season as they stood after delivery ``at``."""
    current = history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
    return current.groupBy("season", "player_id").agg(F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("total_pts"))


def game_details_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of every box-score line."""
    rows = delivered_lines(read_raw(spark, source_dir, "game_details"), read_raw(spark, source_dir, "games"))
    return versions_of(rows).select(*DETAIL_KEY, "known_from", "known_to", "season", "min", "pts")
