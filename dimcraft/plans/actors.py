"""Actors: cumulative yearly film table, quality tiers, type-2 history and input checks.

Input: ``actor_films`` (one row per actor and film credit, some delivered twice).
An actor is known by ``actorid``.

Tables built here:

- ``actors`` (key ``actor_id, current_year``, partitioned by ``current_year``): for
  every year from an actor's first film through the cut-off, the actor's name as
  first credited, all films so far, the quality tier of that year's mean rating,
  and activity.
- ``actors_history_scd`` (key ``actor_id, start_date`` per version, partitioned by
  the as-of ``current_year``): runs of unchanged ``quality_class`` and ``is_active``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimcraft.functions.bands import quality_class
from dimcraft.operators import checks, cumulative, scd
from dimcraft.operators.dedup import distinct_rows
from dimcraft.sources.raw import read_raw
from dimcraft.sources.tables import PartitionedTable, work_dir

KEY = "actor_id"
PERIOD = "current_year"
TRACKED = ["quality_class", "is_active"]
FILM_FIELDS = ["film", "votes", "rating", "filmid", "year"]
LAST_YEAR = 2021

FILM = T.StructType([
    T.StructField("film", T.StringType()), T.StructField("votes", T.IntegerType()),
    T.StructField("rating", T.FloatType()), T.StructField("filmid", T.StringType()),
    T.StructField("year", T.IntegerType()),
])
ACTORS_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("actor_name", T.StringType()),
    T.StructField("films", T.ArrayType(FILM)), T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()), T.StructField(PERIOD, T.IntegerType()),
])
ACTORS_SCD_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("actor_name", T.StringType()),
    T.StructField("quality_class", T.StringType()), T.StructField("is_active", T.BooleanType()),
    T.StructField("start_date", T.IntegerType()), T.StructField("end_date", T.IntegerType()),
    T.StructField(PERIOD, T.IntegerType()),
])
SNAPSHOT_COLUMNS = [f.name for f in ACTORS_SCHEMA.fields]
SCD_COLUMNS = [f.name for f in ACTORS_SCD_SCHEMA.fields]


# ---------------------------------------------------------------- building blocks

def film_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``actor_films`` with exact repeated rows once, keyed by ``actor_id``."""
    return distinct_rows(read_raw(spark, source_dir, "actor_films")).withColumnRenamed("actorid", KEY)


def mean_rating(items: Column) -> Column:
    """Mean of the non-NULL ratings of ``items`` in double precision; NULL if none.

    Summed in item order, which is the same (by filmid) in the backfill and the
    step, so both give bit-identical means.
    """
    rated = F.filter(items, lambda x: x["rating"].isNotNull())
    total = F.aggregate(rated, F.lit(0.0), lambda acc, x: acc + x["rating"].cast("double"))
    return F.when(F.size(rated) > 0, total / F.size(rated))


def collect_actors(facts: DataFrame, through: int) -> DataFrame:
    """One row per actor with all films up to ``through`` sorted by (year, filmid)."""
    return cumulative.collect_history(
        facts.where(F.col("year") <= through), [KEY], "year", ["film", "votes", "rating", "actor"],
        order_within=["filmid"],
    )


def snapshots_from_collected(collected: DataFrame, through: int, since: int | None = None) -> DataFrame:
    snaps = cumulative.expand_snapshots(collected, PERIOD, through, since)
    snaps = snaps.withColumn("_h", cumulative.history_upto(F.col("history_all"), "year", F.col(PERIOD)))
    this_year = F.filter(F.col("_h"), lambda x: x["year"] == F.col(PERIOD))
    first_year = F.filter(F.col("history_all"), lambda x: x["year"] == F.col("first_period"))
    return snaps.select(
        KEY,
        F.array_min(F.transform(first_year, lambda x: x["actor"])).alias("actor_name"),
        cumulative.project_items(F.col("_h"), FILM_FIELDS).alias("films"),
        quality_class(mean_rating(this_year)).alias("quality_class"),
        (F.size(this_year) > 0).alias("is_active"),
        F.col(PERIOD).cast("int").alias(PERIOD),
    )


def actors_snapshots(facts: DataFrame, through: int, since: int | None = None) -> DataFrame:
    """Every actors snapshot from each actor's first year (or ``since``) to ``through``."""
    return snapshots_from_collected(collect_actors(facts, through), through, since)


def actors_step(prev: DataFrame, facts: DataFrame, year: int) -> DataFrame:
    """Snapshot ``year`` from snapshot ``year - 1`` and that year's films."""
    cur = (
        facts.where(F.col("year") == year)
        .groupBy(KEY)
        .agg(F.array_sort(F.collect_set(F.struct("year", "filmid", "film", "votes", "rating", "actor"))).alias("_y"))
        .select(
            KEY,
            cumulative.project_items(F.col("_y"), FILM_FIELDS).alias("_items"),
            F.array_min(F.transform("_y", lambda x: x["actor"])).alias("actor_name"),
            quality_class(mean_rating(F.col("_y"))).alias("quality_class"),
        )
    )
    m = cumulative.cumulate_step(
        prev.select(*SNAPSHOT_COLUMNS), cur, [KEY], "films", "_items", ["actor_name"], prefer="old",
        from_cur=["quality_class"],
    )
    return m.select(
        KEY, "actor_name", F.col("films").cast(T.ArrayType(FILM)).alias("films"),
        F.col("cur_quality_class").alias("quality_class"),
        F.col("_in_cur").alias("is_active"),
        F.lit(year).cast("int").alias(PERIOD),
    )


def actors_scd_version(snapshots: DataFrame, as_of: int) -> DataFrame:
    return scd.scd2_backfill(
        snapshots, [KEY], PERIOD, TRACKED, as_of, "start_date", "end_date", PERIOD, carry=["actor_name"]
    ).select(*SCD_COLUMNS)


def actors_scd_advance(version: DataFrame, snapshot: DataFrame, prev_year: int, year: int) -> DataFrame:
    return scd.scd2_step(
        version, snapshot, [KEY], TRACKED, "start_date", "end_date", PERIOD, prev_year, year,
        carry=["actor_name"],
    ).select(*SCD_COLUMNS)


# ---------------------------------------------------------------- queries

def film_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ``actor_films`` rows (repeats included) keyed by ``actor_id``, for jobs that collapse
    repeats in their collected sets."""
    return read_raw(spark, source_dir, "actor_films").withColumnRenamed("actorid", KEY)


def actors_cumulative_backfill(spark: SparkSession, source_dir: str, through: int = LAST_YEAR) -> DataFrame:
    """Every actors snapshot from each actor's first film year through ``through``."""
    return actors_snapshots(film_rows(spark, source_dir), through)


def actors_cumulative_step(spark: SparkSession, source_dir: str, year: int = 2000) -> DataFrame:
    """Advance the actors snapshot of ``year - 1`` by that year's films."""
    facts = film_facts(spark, source_dir)
    prev = actors_snapshots(facts, year - 1, since=year - 1)
    return actors_step(prev, facts, year)


def actors_quality_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality tier of each actor and year from the mean rating of that year's films."""
    f = film_facts(spark, source_dir)
    g = f.groupBy(KEY, "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_films"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
    )
    return g.withColumn("quality_class", quality_class(F.col("avg_rating")))


def actors_films_unnest(spark: SparkSession, source_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """The ``year`` snapshot flattened to one row per actor and film."""
    snap = actors_snapshots(film_rows(spark, source_dir), year, since=year)
    return cumulative.unnest_history(snap, [KEY, "actor_name"], "films")


def actors_snapshot_at_year(spark: SparkSession, source_dir: str, year: int = 2010) -> DataFrame:
    """State of every actor already seen, as of ``year``."""
    snap = actors_snapshots(film_rows(spark, source_dir), year, since=year)
    return snap.select(
        KEY, "actor_name", "quality_class", "is_active",
        F.size("films").cast("int").alias("n_films"),
        F.array_max(F.transform("films", lambda x: x["year"])).alias("last_film_year"),
        PERIOD,
    )


def actor_films_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(actorid, filmid)`` keys of ``actor_films`` that occur in more than one row."""
    raw = read_raw(spark, source_dir, "actor_films")
    return checks.key_violations(raw, ["actorid", "filmid"], rename={"actorid": KEY}).where(
        F.col("n_rows") > 1
    )


def actor_films_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, repeat-free rows of ``actor_films`` with actor, film and year present."""
    good, _bad = checks.split_null_keys(read_raw(spark, source_dir, "actor_films"), ["actorid", "filmid", "year"])
    return distinct_rows(good)


def ingest_actor_films(spark: SparkSession, source_dir: str, path: str, quarantine_path: str) -> None:
    """Typed ingest of ``actor_films``: keyed distinct rows by year, NULL-key rows quarantined."""
    raw = read_raw(spark, source_dir, "actor_films")
    checks.ingest_with_quarantine(raw, ["actorid", "filmid", "year"], path, quarantine_path, "year")


def actors_at(spark: SparkSession, actors_path: str, year: int, actor_id: str | None = None) -> DataFrame:
    """The stored snapshot of every actor, or of one, as of ``year`` (reads only that year's partition)."""
    key = [(KEY, actor_id)] if actor_id is not None else []
    return cumulative.snapshot_at(actors_table(actors_path).read(spark), PERIOD, year, key)


def actors_scd_backfill(spark: SparkSession, source_dir: str, as_of: int = 2020) -> DataFrame:
    """The actor history version as of ``as_of``."""
    return actors_scd_version(actors_cumulative_backfill(spark, source_dir, as_of), as_of)


def actors_scd_incremental(spark: SparkSession, source_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """Version ``year`` of the actor history from version ``year - 1`` and the new snapshot."""
    facts = film_rows(spark, source_dir)
    collected = collect_actors(facts, year)
    version = actors_scd_version(snapshots_from_collected(collected, year - 1), year - 1)
    snapshot = snapshots_from_collected(collected, year, since=year)
    return actors_scd_advance(version, snapshot, year - 1, year)


# ---------------------------------------------------------------- table jobs

def actors_table(path: str) -> PartitionedTable:
    # One history makes a row for every period; tasks write these where they arise, without a shuffle.
    return PartitionedTable(path, [PERIOD], ACTORS_SCHEMA, sort_within=[KEY], rebalance=False)


def actors_scd_table(path: str) -> PartitionedTable:
    return PartitionedTable(path, [PERIOD], ACTORS_SCD_SCHEMA, sort_within=[KEY, "start_date"])


def build_actors_table(
    spark: SparkSession, source_dir: str, path: str, through: int = LAST_YEAR,
    years_per_job: int = 10, resume: bool = True,
) -> list[int]:
    """Write every actors snapshot through ``through``, resuming after the last complete year.

    Same scheme as the players table: histories checkpointed once, then one job
    per block of years, each replacing only its own year partitions.
    """
    table = actors_table(path)
    facts = film_facts(spark, source_dir).where(F.col("year") <= through)
    first = facts.agg(F.min("year")).first()[0]
    if first is None:
        return []
    done = {int(v) for v in table.partition_values(spark)} if resume else set()
    start = first
    while resume and start in done and start <= through:
        start += 1
    if start > through:
        return []
    work_dir(spark)
    collected = collect_actors(facts, through).checkpoint()
    written, a = [], start
    while a <= through:
        b = min(a + years_per_job - 1, through)
        table.write(snapshots_from_collected(collected, b, since=a))
        written.extend(range(a, b + 1))
        a = b + 1
    return written


def advance_actors_table(spark: SparkSession, source_dir: str, path: str, year: int) -> None:
    """Write snapshot ``year`` from the stored snapshot ``year - 1``; replaces that year only."""
    table = actors_table(path)
    table.create(spark)
    prev = table.read(spark).where(F.col(PERIOD) == year - 1)
    table.write(actors_step(prev, film_facts(spark, source_dir), year))


def write_actors_scd_version(spark: SparkSession, actors_path: str, scd_path: str, as_of: int) -> None:
    snaps = actors_table(actors_path).read(spark).where(F.col(PERIOD) <= as_of)
    actors_scd_table(scd_path).write(actors_scd_version(snaps, as_of))


def advance_actors_scd(spark: SparkSession, actors_path: str, scd_path: str, year: int) -> None:
    """Append history version ``year`` from version ``year - 1``; other versions untouched."""
    t = actors_scd_table(scd_path)
    version = t.read(spark).where(F.col(PERIOD) == year - 1)
    snapshot = actors_table(actors_path).read(spark).where(F.col(PERIOD) == year)
    t.write(actors_scd_advance(version, snapshot, year - 1, year))
