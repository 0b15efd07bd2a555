"""Web activity: typed ingest with quarantine, daily active users and the users_cumulated date list.

Input: ``web_events`` (one row per page request). ``event_time`` is text; a row
counts as activity when its time is valid and ``user_id`` is present, and its day
is the date part of the time. Late rows count for their own day.

``users_cumulated`` (key ``user_id, date``, partitioned by ``date``) holds, for
every user and day from the user's first active day, the ascending list of days
active so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimcraft.functions.times import parse_event_time
from dimcraft.operators import cumulative
from dimcraft.operators.dedup import distinct_rows
from dimcraft.sources.raw import read_raw
from dimcraft.sources.tables import PartitionedTable, new_run_dir, work_dir

MONTH_START = dt.date(2023, 1, 1)
MONTH_END = dt.date(2023, 1, 31)
USERS_CUMULATED_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("dates_active", T.ArrayType(T.DateType())),
    T.StructField("date", T.DateType()),
])
# Estimates of distinct counts use a relative standard deviation of 0.5%, so a 2%
# error bound is four standard deviations.
APPROX_RSD = 0.005


# ---------------------------------------------------------------- building blocks

def with_event_ts(events: DataFrame) -> DataFrame:
    """Adds ``event_ts`` (NULL when ``event_time`` is not a valid time)."""
    return events.withColumn("event_ts", parse_event_time(F.col("event_time")))


def counted(events: DataFrame) -> DataFrame:
    """Rows that count as activity, with ``user_id`` as text and the ``day``."""
    e = with_event_ts(events)
    return e.where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull()).select(
        F.col("user_id").cast("string").alias("user_id"), F.col("event_ts").cast("date").alias("day"),
        "device_id",
    )


def active_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user_id, day) pairs. The map-side partial aggregate collapses a heavy
    user's many events per day before anything is shuffled."""
    return counted(events).select("user_id", "day").distinct()


def collect_days(pairs: DataFrame, through: dt.date) -> DataFrame:
    """Each user's sorted distinct active days up to ``through``, and the first of them.

    One shuffle; sets are combined map-side, so a heavy user ships at most one entry per
    day and task. Repeated pairs are fine.
    """
    return pairs.where(F.col("day") <= F.lit(through)).groupBy("user_id").agg(
        F.array_sort(F.collect_set("day")).alias("days"), F.min("day").alias("first_day")
    )


def expand_days(collected: DataFrame, through: dt.date, since: dt.date | None = None) -> DataFrame:
    """users_cumulated rows for days ``[since or first, through]``; each is a filter of the user's list."""
    start = F.col("first_day") if since is None else F.greatest(F.col("first_day"), F.lit(since))
    rows = collected.where(start <= F.lit(through)).withColumn(
        "date", F.explode(F.sequence(start, F.lit(through), F.expr("INTERVAL 1 DAY")))
    )
    return rows.select(
        "user_id", F.filter("days", lambda d: d <= F.col("date")).alias("dates_active"), "date"
    )


def datelist_snapshots(pairs: DataFrame, through: dt.date, since: dt.date | None = None) -> DataFrame:
    """users_cumulated rows for days ``[since or first, through]`` from (user_id, day) rows."""
    return expand_days(collect_days(pairs, through), through, since)


def events_of_days(events: DataFrame, last: dt.date, first: dt.date | None = None) -> DataFrame:
    """Events whose time text names a day of ``[first, last]``.

    Valid times begin with their day, so comparing texts is enough, and the Parquet scan can skip
    row groups by it. Invalid texts may pass; parsing drops them.
    """
    rows = events.where(F.col("event_time") < str(last + dt.timedelta(days=1)))
    return rows if first is None else rows.where(F.col("event_time") >= str(first))


def datelist_step(prev: DataFrame, pairs: DataFrame, day: dt.date) -> DataFrame:
    """users_cumulated for ``day`` from the rows of the day before and the day's active users.

    ``pairs`` holds (user_id, day) rows, repeats allowed.
    """
    cur = pairs.where(F.col("day") == F.lit(day)).select("user_id").distinct().select(
        "user_id", F.array(F.lit(day)).alias("_today")
    )
    m = cumulative.cumulate_step(prev.select("user_id", "dates_active"), cur, ["user_id"], "dates_active", "_today")
    return m.select("user_id", "dates_active", F.lit(day).alias("date"))


# ---------------------------------------------------------------- queries

def web_events_parse_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid web events, typed, each distinct row once."""
    e = with_event_ts(read_raw(spark, source_dir, "web_events"))
    return distinct_rows(e.where(F.col("event_ts").isNotNull()))


def web_events_invalid_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct unreadable ``event_time`` texts with their row and user counts."""
    e = with_event_ts(read_raw(spark, source_dir, "web_events")).where(F.col("event_ts").isNull())
    return e.groupBy("event_time").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct("user_id").cast("bigint").alias("n_users"),
    )


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (user, day) pairs with at least one counted event."""
    return active_pairs(read_raw(spark, source_dir, "web_events")).select(
        "user_id", F.col("day").alias("date_active")
    )


def daily_active_user_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: distinct active users, counted events and anonymous events.

    Aggregated in two levels, (day, user) then day, both combined map-side, so a
    crawler account with a large share of all rows never lands in one task whole.
    """
    e = with_event_ts(read_raw(spark, source_dir, "web_events")).where(F.col("event_ts").isNotNull())
    per_user = e.groupBy(F.col("event_ts").cast("date").alias("date_active"), "user_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_day = per_user.groupBy("date_active").agg(
        F.count("user_id").cast("bigint").alias("n_users"),
        F.sum(F.when(F.col("user_id").isNotNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("n_events"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("anonymous_events"),
    )
    return per_day.where(F.col("n_users") > 0)


def daily_active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, an estimate of distinct active users (HyperLogLog++ sketch, fixed memory per day)."""
    c = counted(read_raw(spark, source_dir, "web_events"))
    return c.groupBy(F.col("day").alias("date_active")).agg(
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("est_users")
    )


def monthly_active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: estimated distinct users and devices over all valid rows."""
    e = with_event_ts(read_raw(spark, source_dir, "web_events")).where(F.col("event_ts").isNotNull())
    return e.agg(
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("est_users"),
        F.approx_count_distinct("device_id", APPROX_RSD).cast("double").alias("est_devices"),
    )


def user_active_days_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: active days, first and last active day, and counted events."""
    c = counted(read_raw(spark, source_dir, "web_events"))
    per_day = c.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum("_n").cast("bigint").alias("n_events"),
    )


def users_active_last_7_days(
    spark: SparkSession, source_dir: str, start: dt.date = MONTH_START, end: dt.date = MONTH_END
) -> DataFrame:
    """Per day of ``[start, end]``: users active that day and within the 7 days ending on it.

    The one large shuffle collects each user's active days. Every user then yields each window
    day at most once, marked if it is an active day, and the counts per day are combined map-side.
    """
    users = collect_days(counted(read_raw(spark, source_dir, "web_events")), end)
    window = F.array_distinct(F.flatten(F.transform(
        "days", lambda d: F.sequence(d, F.date_add(d, 6), F.expr("INTERVAL 1 DAY"))
    )))
    per_user = users.select("days", F.explode(window).alias("date")).where(
        F.col("date").between(F.lit(start), F.lit(end))
    ).select("date", F.array_contains("days", F.col("date")).alias("_today"))
    counts = per_user.groupBy("date").agg(
        F.count(F.when(F.col("_today"), 1)).cast("bigint").alias("dau"),
        F.count(F.lit(1)).cast("bigint").alias("wau"),
    )
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    out = spine.join(counts, "date", "left")
    return out.select(
        "date", F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce(F.col("wau"), F.lit(0)).cast("bigint").alias("wau"),
    )


def users_cumulated_backfill(spark: SparkSession, source_dir: str, through: dt.date = MONTH_END) -> DataFrame:
    """Every users_cumulated row from each user's first active day through ``through``."""
    return datelist_snapshots(counted(read_raw(spark, source_dir, "web_events")), through)


def users_cumulated_step(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2023, 1, 2)) -> DataFrame:
    """Advance users_cumulated from the day before ``day`` to ``day``."""
    events = read_raw(spark, source_dir, "web_events")
    before = day - dt.timedelta(days=1)
    prev = datelist_snapshots(counted(events_of_days(events, before)), before, since=before)
    return datelist_step(prev, counted(events_of_days(events, day, first=day)), day)


def user_growth_accounting(
    spark: SparkSession, source_dir: str, start: dt.date = MONTH_START, end: dt.date = MONTH_END
) -> DataFrame:
    """Per day, how many users are new, retained, resurrected, churned or dormant.

    A user is counted from the first active day on: active today for the first time (new), also
    yesterday (retained) or earlier (resurrected); or not today but yesterday (churned), or neither.
    """
    users = collect_days(counted(read_raw(spark, source_dir, "web_events")), end).where(F.col("first_day") <= F.lit(end))
    daily = users.select("days", "first_day", F.explode(F.sequence(
        F.greatest("first_day", F.lit(start)), F.lit(end), F.expr("INTERVAL 1 DAY")
    )).alias("date"))
    today = F.array_contains("days", F.col("date"))
    yesterday = F.array_contains("days", F.date_sub("date", 1))
    new = F.col("first_day") == F.col("date")
    states = {
        "new_users": new, "retained_users": today & yesterday, "resurrected_users": today & ~yesterday & ~new,
        "churned_users": ~today & yesterday, "dormant_users": ~today & ~yesterday,
    }
    counts = daily.groupBy("date").agg(*[F.count_if(c).alias(name) for name, c in states.items()])
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return spine.join(counts, "date", "left").select(
        "date", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in states]
    )


def user_retention_cohorts(spark: SparkSession, source_dir: str, end: dt.date = MONTH_END) -> DataFrame:
    """For users grouped by first active day, the share active again on each following day through ``end``.

    Each user adds one row per active day; days without activity come from the cohorts themselves.
    """
    users = collect_days(counted(read_raw(spark, source_dir, "web_events")), end)
    active = users.select(F.col("first_day").alias("cohort_date"), F.explode("days").alias("_day")).groupBy(
        "cohort_date", F.date_diff("_day", "cohort_date").alias("day_number")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("active_users"))
    # Everyone is active on day 0, so that day's count is the cohort's size.
    cohorts = active.where("day_number = 0").select("cohort_date", F.col("active_users").alias("cohort_users"))
    grid = cohorts.withColumn("day_number", F.explode(F.sequence(F.lit(0), F.date_diff(F.lit(end), "cohort_date"))))
    found = F.coalesce("active_users", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort_date", "day_number"], "left").select(
        "cohort_date", "day_number", "cohort_users", found.alias("active_users"), (found / F.col("cohort_users")).alias("retention")
    )


# ---------------------------------------------------------------- table jobs

def users_cumulated_table(path: str) -> PartitionedTable:
    """Date lists by day. A user's list makes a row for every day, so tasks write these rows where they
    arise: shuffling them would move each list once a day."""
    return PartitionedTable(path, ["date"], USERS_CUMULATED_SCHEMA, rebalance=False)


def ingest_web_events(spark: SparkSession, source_dir: str, path: str, quarantine_path: str) -> None:
    """Typed ingest: invalid times to the quarantine table, valid distinct rows partitioned by day.

    Both tables are replaced whole, so a day that left the input leaves the table too."""
    e = with_event_ts(read_raw(spark, source_dir, "web_events"))
    e.where(F.col("event_ts").isNull()).drop("event_ts").write.mode("overwrite").parquet(quarantine_path)
    valid = distinct_rows(e.where(F.col("event_ts").isNotNull())).withColumn("day", F.col("event_ts").cast("date"))
    table = PartitionedTable(path, ["day"], rebalance=False)
    table.layout(valid).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)


def build_users_cumulated(
    spark: SparkSession, source_dir: str, path: str, through: dt.date = MONTH_END,
    days_per_job: int = 7, resume: bool = True, quarantine_path: str | None = None,
) -> list[dt.date]:
    """Write users_cumulated through ``through``, resuming after the last complete day.

    Each user's active days are collected and checkpointed once; then each job writes a
    block of ``days_per_job`` days, replacing only those day partitions. Events whose time
    cannot be read go to ``quarantine_path``, if given.
    """
    work_dir(spark)
    table = users_cumulated_table(path)
    events = read_raw(spark, source_dir, "web_events")
    if quarantine_path:
        with_event_ts(events).where("event_ts IS NULL").drop("event_ts").write.mode("overwrite").parquet(quarantine_path)
    users = collect_days(counted(events), through).checkpoint()
    first = users.agg(F.min("first_day")).first()[0]
    if first is None:
        return []
    done = {dt.date.fromisoformat(v) for v in table.partition_values(spark)} if resume else set()
    start = first
    while resume and start in done and start <= through:
        start += dt.timedelta(days=1)
    if start > through:
        return []
    written, a = [], start
    while a <= through:
        b = min(a + dt.timedelta(days=days_per_job - 1), through)
        table.write(expand_days(users, b, since=a))
        written.extend(a + dt.timedelta(days=i) for i in range((b - a).days + 1))
        a = b + dt.timedelta(days=1)
    return written


def advance_users_cumulated(spark: SparkSession, source_dir: str, path: str, day: dt.date) -> None:
    """Write day ``day`` of users_cumulated from the stored previous day; replaces that day only."""
    table = users_cumulated_table(path)
    table.create(spark)
    prev = table.read(spark).where(F.col("date") == F.lit(day - dt.timedelta(days=1)))
    events = events_of_days(read_raw(spark, source_dir, "web_events"), day, first=day)
    table.write(datelist_step(prev, counted(events), day))


def merge_late_events(spark: SparkSession, path: str, late: DataFrame, through: dt.date = MONTH_END) -> DataFrame:
    """Merge events that arrive after their day was written into users_cumulated; returns the changed rows.

    A late day enters its user's list for that day and every later one through ``through``. Only users
    with late events are recomputed; the days that change are rewritten with the other users' rows as
    they were. Days that a list has already change nothing, so a batch can be merged again.
    """
    work_dir(spark)
    table = users_cumulated_table(path)
    table.create(spark)
    users = collect_days(counted(late), through).checkpoint()
    first = users.agg(F.min("first_day")).first()[0]
    late_rows = expand_days(users, through).withColumnRenamed("dates_active", "_late")
    known = table.read(spark).where(F.col("date") >= F.lit(first))  # lists of earlier days can't change
    none = F.array().cast("array<date>")
    merged = F.array_sort(F.array_union(F.coalesce("dates_active", none), "_late"))
    changed = (
        late_rows.join(known, ["user_id", "date"], "left")
        .where(F.col("dates_active").isNull() | (F.size(merged) > F.size("dates_active")))
        .select("user_id", "date", merged.alias("dates_active"))
    ).checkpoint()
    if not changed.isEmpty():
        others = table.read_touched(spark, changed).join(changed, ["user_id", "date"], "left_anti")
        table.write(others.unionByName(changed).checkpoint())
    return changed


def users_cumulated_late_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of users_cumulated that the late source adds or changes once all other events are in.

    The source that delivers late writes a ``T`` between date and time.
    """
    events = read_raw(spark, source_dir, "web_events")
    late = F.substring("event_time", 11, 1) == "T"
    path = f"{new_run_dir(spark, 'late-events')}/users_cumulated"
    users_cumulated_table(path).write(datelist_snapshots(counted(events.where(~late)), MONTH_END))
    return merge_late_events(spark, path, events.where(late))
