"""Players: cumulative season table, scoring tiers, type-2 history and input checks.

Input: ``player_seasons`` (one row per player and season, some rows delivered
twice). A player is known by ``player_name`` exactly as stored.

Tables built here:

- ``players`` (key ``player_name, current_season``, partitioned by ``current_season``):
  for every season from a player's first through the cut-off, the latest known
  descriptive attributes, all season stats so far, the scoring tier of the latest
  active season, and activity.
- ``players_scd`` (key ``player_name, start_season`` per version, partitioned by the
  as-of ``current_season``): runs of unchanged ``scoring_class`` and ``is_active``.

Every query function takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimcraft.functions.bands import scoring_class
from dimcraft.operators import checks, cumulative, scd
from dimcraft.operators.dedup import distinct_rows
from dimcraft.sources.raw import read_raw
from dimcraft.sources.tables import PartitionedTable, new_run_dir, work_dir

KEY = "player_name"
PERIOD = "current_season"
ATTRS = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
STATS = ["season", "gp", "pts", "reb", "ast"]
TRACKED = ["scoring_class", "is_active"]
LAST_SEASON = 2022

SEASON_STATS = T.StructType([
    T.StructField("season", T.IntegerType()), T.StructField("gp", T.IntegerType()),
    T.StructField("pts", T.FloatType()), T.StructField("reb", T.FloatType()),
    T.StructField("ast", T.FloatType()),
])
PLAYERS_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + [T.StructField(a, T.StringType()) for a in ATTRS]
    + [
        T.StructField("seasons_stats", T.ArrayType(SEASON_STATS)),
        T.StructField("scoring_class", T.StringType()),
        T.StructField("years_since_last_active", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField(PERIOD, T.IntegerType()),
    ]
)
PLAYERS_SCD_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("scoring_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("start_season", T.IntegerType()),
    T.StructField("end_season", T.IntegerType()), T.StructField(PERIOD, T.IntegerType()),
])
SNAPSHOT_COLUMNS = [f.name for f in PLAYERS_SCHEMA.fields]
SCD_COLUMNS = [f.name for f in PLAYERS_SCD_SCHEMA.fields]


# ---------------------------------------------------------------- building blocks

def season_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``player_seasons`` with exact repeated rows once."""
    return distinct_rows(read_raw(spark, source_dir, "player_seasons"))


def collect_players(facts: DataFrame, through: int) -> DataFrame:
    """One row per player with the sorted history of all seasons up to ``through``.

    ``facts`` may hold exact repeated rows; they collapse in the collected set.
    """
    return cumulative.collect_history(
        facts.where(F.col("season") <= through), [KEY], "season", [*STATS[1:], *ATTRS]
    )


def snapshots_from_collected(collected: DataFrame, through: int, since: int | None = None) -> DataFrame:
    """Players snapshots for seasons ``[since or first, through]`` from :func:`collect_players`."""
    snaps = cumulative.expand_snapshots(collected, PERIOD, through, since)
    snaps = snaps.withColumn("_h", cumulative.history_upto(F.col("history_all"), "season", F.col(PERIOD)))
    last = F.try_element_at(F.col("_h"), F.lit(-1))
    return snaps.select(
        KEY,
        *[cumulative.latest_non_null(F.col("_h"), a).alias(a) for a in ATTRS],
        cumulative.project_items(F.col("_h"), STATS).alias("seasons_stats"),
        scoring_class(last["pts"]).alias("scoring_class"),
        (F.col(PERIOD) - last["season"]).cast("int").alias("years_since_last_active"),
        (last["season"] == F.col(PERIOD)).alias("is_active"),
        F.col(PERIOD).cast("int").alias(PERIOD),
    )


def players_snapshots(facts: DataFrame, through: int, since: int | None = None) -> DataFrame:
    """Every players snapshot from each player's first season (or ``since``) to ``through``.

    Closed form of repeating :func:`players_step`: one shuffle by player, then each
    snapshot is a projection of the player's sorted history.
    """
    return snapshots_from_collected(collect_players(facts, through), through, since)


def players_step(prev: DataFrame, facts: DataFrame, season: int) -> DataFrame:
    """Snapshot ``season`` from snapshot ``season - 1`` and that season's rows."""
    cur = facts.where(F.col("season") == season).select(
        KEY, *ATTRS, F.array(F.struct(*[F.col(s) for s in STATS])).alias("_items"), F.col("pts"),
    )
    prev = prev.select(*SNAPSHOT_COLUMNS)
    m = cumulative.cumulate_step(
        prev, cur, [KEY], "seasons_stats", "_items", ATTRS, prefer="new",
        from_prev=["scoring_class", "years_since_last_active"], from_cur=["pts"],
    )
    active = F.col("_in_cur")
    return m.select(
        KEY, *ATTRS, F.col("seasons_stats").cast(T.ArrayType(SEASON_STATS)).alias("seasons_stats"),
        F.when(active, scoring_class(F.col("cur_pts"))).otherwise(F.col("prev_scoring_class")).alias("scoring_class"),
        F.when(active, F.lit(0)).otherwise(F.col("prev_years_since_last_active") + 1).cast("int")
        .alias("years_since_last_active"),
        active.alias("is_active"),
        F.lit(season).cast("int").alias(PERIOD),
    )


def players_scd_version(snapshots: DataFrame, as_of: int) -> DataFrame:
    """The history version as of ``as_of`` from snapshots (runs of the tracked values)."""
    return scd.scd2_backfill(snapshots, [KEY], PERIOD, TRACKED, as_of, "start_season", "end_season", PERIOD)


def players_scd_advance(version: DataFrame, snapshot: DataFrame, prev_season: int, season: int) -> DataFrame:
    """Version ``season`` from version ``prev_season`` and the ``season`` snapshot."""
    return scd.scd2_step(
        version, snapshot, [KEY], TRACKED, "start_season", "end_season", PERIOD, prev_season, season
    ).select(*SCD_COLUMNS)


# ---------------------------------------------------------------- queries

def season_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ``player_seasons`` rows (repeats included) for jobs that collapse repeats themselves."""
    return read_raw(spark, source_dir, "player_seasons")


def players_cumulative_backfill(spark: SparkSession, source_dir: str, through: int = LAST_SEASON) -> DataFrame:
    """Every players snapshot from each player's first season through ``through``."""
    return players_snapshots(season_rows(spark, source_dir), through)


def players_cumulative_step(spark: SparkSession, source_dir: str, season: int = 2010) -> DataFrame:
    """Advance the players snapshot of ``season - 1`` by the rows of ``season``."""
    facts = season_facts(spark, source_dir)
    prev = players_snapshots(facts, season - 1, since=season - 1)
    return players_step(prev, facts, season)


def players_scoring_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoring tier of each player season."""
    f = season_facts(spark, source_dir)
    return f.select(KEY, "season", "pts", scoring_class(F.col("pts")).alias("scoring_class"))


def players_activity_recency(spark: SparkSession, source_dir: str, through: int = LAST_SEASON) -> DataFrame:
    """Per player and season through ``through``: active or not, and seasons since last played."""
    snaps = players_cumulative_backfill(spark, source_dir, through)
    return snaps.select(
        KEY, F.col(PERIOD).alias("season"), "is_active", "years_since_last_active",
        (F.col(PERIOD) - F.col("years_since_last_active")).cast("int").alias("last_active_season"),
    )


def players_history_unnest(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """The ``season`` snapshot flattened back to one row per player and season of history."""
    snap = players_snapshots(season_rows(spark, source_dir), season, since=season)
    return cumulative.unnest_history(snap, [KEY], "seasons_stats")


def players_snapshot_at_season(spark: SparkSession, source_dir: str, season: int = 2015) -> DataFrame:
    """State of every player already seen, as of ``season``."""
    snap = players_snapshots(season_rows(spark, source_dir), season, since=season)
    return snapshot_summary(snap)


def snapshot_summary(snap: DataFrame) -> DataFrame:
    """A snapshot reduced to tier, activity, and history length and end."""
    return snap.select(
        KEY, "scoring_class", "is_active", "years_since_last_active",
        F.size("seasons_stats").cast("int").alias("n_seasons"),
        F.array_max(F.transform("seasons_stats", lambda x: x["season"])).alias("last_season"),
        PERIOD,
    )


def players_improvement_report(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Players ranked by last season's points over first season's, as of ``season``."""
    snap = players_snapshots(season_rows(spark, source_dir), season, since=season)
    return cumulative.history_ratio(snap, [KEY], "seasons_stats", "pts", "improvement")


def players_career_totals(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Career summary per player from the ``season`` snapshot."""
    snap = players_snapshots(season_rows(spark, source_dir), season, since=season)
    h = F.col("seasons_stats")
    seasons = F.transform(h, lambda x: x["season"])
    scored = F.filter(h, lambda x: x["pts"].isNotNull())
    return snap.select(
        KEY,
        F.array_min(seasons).alias("first_season"),
        F.array_max(seasons).alias("last_season"),
        F.size(h).cast("int").alias("n_seasons"),
        F.aggregate(h, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["gp"].cast("bigint"), F.lit(0)))
        .alias("total_gp"),
        F.when(
            F.size(scored) > 0,
            F.aggregate(scored, F.lit(0.0), lambda acc, x: acc + x["gp"].cast("double") * x["pts"].cast("double")),
        ).alias("total_points"),
        "scoring_class",
    )


def player_seasons_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of ``player_seasons`` that repeat or have a NULL part."""
    return checks.key_violations(read_raw(spark, source_dir, "player_seasons"), [KEY, "season"])


def player_seasons_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, repeat-free rows of ``player_seasons`` that have a full key."""
    good, _bad = checks.split_null_keys(read_raw(spark, source_dir, "player_seasons"), [KEY, "season"])
    return distinct_rows(good)


def ingest_player_seasons(spark: SparkSession, source_dir: str, path: str, quarantine_path: str) -> None:
    """Typed ingest of ``player_seasons``: keyed distinct rows by season, NULL-key rows quarantined."""
    raw = read_raw(spark, source_dir, "player_seasons")
    checks.ingest_with_quarantine(raw, [KEY, "season"], path, quarantine_path, "season")


def players_at(spark: SparkSession, players_path: str, season: int, player: str | None = None) -> DataFrame:
    """The stored snapshot of every player, or of one, as of ``season``.

    Reads only that season's partition and, as it is sorted by name, only the row groups that can
    hold ``player``.
    """
    key = [(KEY, player)] if player is not None else []
    return cumulative.snapshot_at(players_table(players_path).read(spark), PERIOD, season, key)


def player_class_at(spark: SparkSession, scd_path: str, version: int, player: str, season: int) -> DataFrame:
    """The row of the stored history ``version`` that covers one player's ``season``, skipped or not."""
    rows = cumulative.snapshot_at(players_scd_table(scd_path).read(spark), PERIOD, version, [(KEY, player)])
    return rows.where(F.lit(season).between(F.col("start_season"), F.col("end_season")))


def players_scd_point_lookup(
    spark: SparkSession, source_dir: str, version: int = LAST_SEASON, first: int = 1996
) -> DataFrame:
    """Scoring class and activity of every player in every season from ``first`` through ``version``.

    Answered from a stored history version, so seasons that a player skipped have an answer too;
    seasons before a player's first give NULL. Each history row answers the seasons of its interval,
    so requests and answers meet in an equi-join on player and season.
    """
    path = f"{new_run_dir(spark, 'players-scd')}/history"
    players_scd_table(path).write(players_scd_backfill(spark, source_dir, version))
    history = cumulative.snapshot_at(players_scd_table(path).read(spark), PERIOD, version)
    answers = history.select(
        KEY, F.explode(F.sequence("start_season", "end_season")).alias("season"), "scoring_class", "is_active",
        "start_season", "end_season",
    )
    requests = read_raw(spark, source_dir, "player_seasons").select(KEY).distinct().select(
        KEY, F.explode(F.sequence(F.lit(first), F.lit(version))).alias("season")
    )
    return requests.join(answers, [KEY, "season"], "left")


def players_scd_change_flags(spark: SparkSession, source_dir: str, through: int = 2021) -> DataFrame:
    """Per player snapshot up to ``through``: previous tracked values and the change flag."""
    snaps = players_cumulative_backfill(spark, source_dir, through)
    return scd.change_flags(snaps, [KEY], PERIOD, TRACKED).select(
        KEY, PERIOD, "scoring_class", "is_active", "previous_scoring_class", "previous_is_active",
        "change_indicator",
    )


def players_tier_transitions(spark: SparkSession, source_dir: str, through: int = LAST_SEASON) -> DataFrame:
    """Per season, how many players moved from each scoring class to each class since the
    previous season (staying counts as a move to the same class). A player's first
    season has no previous class and is not a transition; inactive seasons keep the
    class carried in the snapshot.
    """
    snaps = players_cumulative_backfill(spark, source_dir, through)
    flagged = scd.change_flags(snaps, [KEY], PERIOD, ["scoring_class"])
    return (
        flagged.where(F.col("previous_scoring_class").isNotNull())
        .groupBy(F.col(PERIOD).alias("season"), F.col("previous_scoring_class").alias("from_class"),
                 F.col("scoring_class").alias("to_class"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_players"))
    )


def players_scd_streak_ids(spark: SparkSession, source_dir: str, through: int = 2021) -> DataFrame:
    """Run number of unchanged tier and activity per player snapshot up to ``through``."""
    snaps = players_cumulative_backfill(spark, source_dir, through)
    return scd.streaks(snaps, [KEY], PERIOD, TRACKED).select(
        KEY, PERIOD, "scoring_class", "is_active", "streak_identifier"
    )


def players_scd_backfill(spark: SparkSession, source_dir: str, as_of: int = 2021) -> DataFrame:
    """The player history version as of ``as_of``."""
    return players_scd_version(players_cumulative_backfill(spark, source_dir, as_of), as_of)


def _scd_inputs(spark: SparkSession, source_dir: str, prev_season: int, season: int) -> tuple[DataFrame, DataFrame]:
    facts = season_rows(spark, source_dir)
    collected = collect_players(facts, season)
    version = players_scd_version(snapshots_from_collected(collected, prev_season), prev_season)
    snapshot = snapshots_from_collected(collected, season, since=season)
    return version, snapshot


def players_scd_incremental(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Version ``season`` of the player history from version ``season - 1`` and the new snapshot."""
    version, snapshot = _scd_inputs(spark, source_dir, season - 1, season)
    return players_scd_advance(version, snapshot, season - 1, season)


def scd_open_closed_split(spark: SparkSession, source_dir: str, as_of: int = 2021) -> DataFrame:
    """Rows of version ``as_of`` marked open or closed."""
    v = players_scd_backfill(spark, source_dir, as_of)
    return scd.scd2_split(v, "end_season", PERIOD).select(
        KEY, "scoring_class", "is_active", "start_season", "end_season", "is_open"
    )


def _branch(spark: SparkSession, source_dir: str, season: int, fn) -> DataFrame:
    version, snapshot = _scd_inputs(spark, source_dir, season - 1, season)
    open_ = scd.open_rows(version, "end_season", season - 1)
    return fn(open_, snapshot, [KEY], TRACKED, "start_season", "end_season", season)


def scd_unchanged_records(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Open rows whose tier and activity are unchanged in ``season``, extended to it."""
    return _branch(spark, source_dir, season, scd.scd2_unchanged)


def scd_changed_records(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Closed old interval and new one-season interval for players whose values changed."""
    return _branch(spark, source_dir, season, scd.scd2_changed)


def scd_new_records(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Players of the ``season`` snapshot without an open row, as one-season intervals."""
    return _branch(spark, source_dir, season, scd.scd2_new)


def player_season_class_asof(spark: SparkSession, source_dir: str, as_of: int = LAST_SEASON) -> DataFrame:
    """Each player season with the tier recorded for it in the ``as_of`` history version.

    An equi-join on the player plus a range condition on the season: each player
    has few history rows, so the range test runs on a small matched set.
    """
    facts = season_facts(spark, source_dir)
    version = players_scd_version(players_snapshots(facts, as_of), as_of)
    s = facts.select(KEY, "season").alias("s")
    v = version.alias("v")
    j = s.join(v, (F.col(f"s.{KEY}") == F.col(f"v.{KEY}"))
               & F.col("s.season").between(F.col("v.start_season"), F.col("v.end_season")), "inner")
    return j.select(F.col(f"s.{KEY}").alias(KEY), F.col("s.season"), "v.scoring_class", "v.is_active",
                    "v.start_season")


# ---------------------------------------------------------------- table jobs

def players_table(path: str) -> PartitionedTable:
    # One history makes a row for every period; tasks write these where they arise, without a shuffle.
    return PartitionedTable(path, [PERIOD], PLAYERS_SCHEMA, sort_within=[KEY], rebalance=False)


def players_scd_table(path: str) -> PartitionedTable:
    return PartitionedTable(path, [PERIOD], PLAYERS_SCD_SCHEMA, sort_within=[KEY, "start_season"])


def build_players_table(
    spark: SparkSession, source_dir: str, path: str, through: int = LAST_SEASON,
    seasons_per_job: int = 8, resume: bool = True,
) -> list[int]:
    """Write every players snapshot through ``through`` into the table at ``path``.

    Histories are collected once and checkpointed to the shared checkpoint folder;
    snapshots are then written in jobs of ``seasons_per_job`` seasons, each replacing
    only its own season partitions. With ``resume``, seasons already in the table
    (complete, since each job commits atomically) are skipped, so a stopped build
    continues from the last complete season. Returns the seasons written.
    """
    table = players_table(path)
    facts = season_facts(spark, source_dir).where(F.col("season") <= through)
    first = facts.agg(F.min("season")).first()[0]
    if first is None:
        return []
    done = {int(v) for v in table.partition_values(spark)} if resume else set()
    start = first
    while resume and start in done and start <= through:
        start += 1
    if start > through:
        return []
    work_dir(spark)
    collected = collect_players(facts, through).checkpoint()
    written = []
    a = start
    while a <= through:
        b = min(a + seasons_per_job - 1, through)
        snaps = snapshots_from_collected(collected, b, since=a)
        table.write(snaps)
        written.extend(range(a, b + 1))
        a = b + 1
    return written


def advance_players_table(spark: SparkSession, source_dir: str, path: str, season: int) -> None:
    """Write snapshot ``season`` from the stored snapshot ``season - 1`` and the season's rows.

    Rerunning replaces that season only. A missing previous snapshot counts as empty.
    """
    table = players_table(path)
    table.create(spark)
    prev = table.read(spark).where(F.col(PERIOD) == season - 1)
    table.write(players_step(prev, season_facts(spark, source_dir), season))


def write_players_scd_version(spark: SparkSession, players_path: str, scd_path: str, as_of: int) -> None:
    """Write history version ``as_of`` from the stored snapshots up to it."""
    snaps = players_table(players_path).read(spark).where(F.col(PERIOD) <= as_of)
    players_scd_table(scd_path).write(players_scd_version(snaps, as_of))


def advance_players_scd(spark: SparkSession, players_path: str, scd_path: str, season: int) -> None:
    """Append history version ``season`` from version ``season - 1``; other versions untouched."""
    t = players_scd_table(scd_path)
    version = t.read(spark).where(F.col(PERIOD) == season - 1)
    snapshot = players_table(players_path).read(spark).where(F.col(PERIOD) == season)
    t.write(players_scd_advance(version, snapshot, season - 1, season))


def rollover_season(spark: SparkSession, source_dir: str, players_path: str, scd_path: str, season: int) -> DataFrame:
    """Season rollover: write snapshot ``season``, then history version ``season``.

    Both writes replace exactly the ``season`` partition of their table, so a rerun
    after a stop between them completes both and changes nothing else.
    """
    advance_players_table(spark, source_dir, players_path, season)
    advance_players_scd(spark, players_path, scd_path, season)
    return players_scd_table(scd_path).read(spark).where(F.col(PERIOD) == season)


def players_season_rollover(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Build the tables through ``season - 1`` in a fresh folder, roll over to ``season``,
    and return the new history version."""
    run = new_run_dir(spark, "players-rollover")
    players_path, scd_path = f"{run}/players", f"{run}/players_scd"
    build_players_table(spark, source_dir, players_path, through=season - 1)
    write_players_scd_version(spark, players_path, scd_path, season - 1)
    return rollover_season(spark, source_dir, players_path, scd_path, season).select(*SCD_COLUMNS)


def correct_players_season(
    spark: SparkSession, facts: DataFrame, late: DataFrame, players_path: str, scd_path: str, season: int,
    through: int = LAST_SEASON,
) -> DataFrame:
    """Insert the ``late`` rows of ``season`` into the finished players table and history version ``through``.

    ``facts`` holds all player seasons, the late ones included. Only players with a late row are
    rebuilt; snapshots before ``season`` are neither read nor written. The snapshots are written
    first, then the history; a rerun completes both. Returns the history rows ``removed`` and ``added``.
    """
    work_dir(spark)
    affected = late.where(F.col("season") == season).select(KEY).distinct().checkpoint()
    snapshots = players_snapshots(facts.join(affected, KEY, "left_semi"), through).checkpoint()

    table = players_table(players_path)
    others = table.read(spark).where(F.col(PERIOD).between(season, through)).join(affected, KEY, "left_anti")
    table.write(others.unionByName(snapshots.where(F.col(PERIOD) >= season)).checkpoint())

    history = players_scd_table(scd_path)
    version = history.read(spark).where(F.col(PERIOD) == through).checkpoint()
    corrected = players_scd_version(snapshots, through)
    row = [KEY, "start_season", "end_season", *TRACKED]
    before = version.join(affected, KEY, "left_semi").select(*row, F.lit(-1).alias("_sign"))
    changes = before.unionByName(corrected.select(*row, F.lit(1).alias("_sign"))).groupBy(*row).agg(
        F.sum("_sign").alias("_sign")
    ).where("_sign <> 0").select(
        KEY, "start_season", F.when(F.col("_sign") > 0, "added").otherwise("removed").alias("change"), "end_season", *TRACKED
    ).checkpoint()
    history.write(version.join(affected, KEY, "left_anti").unionByName(corrected))
    return changes


def players_season_correction(
    spark: SparkSession, source_dir: str, season: int = 2010, through: int = LAST_SEASON
) -> DataFrame:
    """What changes in the player history when ``season`` is delivered after all the others."""
    facts = season_rows(spark, source_dir)
    run = new_run_dir(spark, "players-correction")
    players_path, scd_path = f"{run}/players", f"{run}/players_scd"
    players_table(players_path).write(players_snapshots(facts.where(F.col("season") != season), through))
    write_players_scd_version(spark, players_path, scd_path, through)
    late = facts.where(F.col("season") == season)
    return correct_players_season(spark, facts, late, players_path, scd_path, season, through)
