"""Web sessions kept current over a stream whose events may arrive days late.

A late event can open a session, extend one, fall inside one or join two. So each batch finds the stored
sessions near its own events, counts these again from the stored events, and puts the result in
their place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dimcraft.functions.times import parse_event_time
from dimcraft.plans.sessions import GAP_MINUTES, SESSIONS, sessions_of, visits_of
from dimcraft.sources.tables import PartitionedTable, new_run_dir, work_dir
from dimcraft.streaming.jobs import WEB_EVENTS_STORE, _run, append_new, stream_table, web_events_store

STORED_SESSIONS = T.StructType([*SESSIONS.fields, T.StructField("midnights", T.IntegerType())])


def live_session_table(path: str) -> PartitionedTable:
    """Sessions by their first day and how many midnights they run past.

    These two tell which days a session touches, so the sessions near an event are found in a few
    partitions, even one that has lasted for weeks.
    """
    return PartitionedTable(path, ["session_date", "midnights"], STORED_SESSIONS)


def near_days(days: list[dt.date]) -> F.Column:
    """Whether a stored session may have an event on one of ``days`` or next to it; decided by its partition alone."""
    first, last = F.col("session_date"), F.date_add("session_date", F.col("midnights"))
    return F.exists(F.array(*[F.lit(d) for d in days]), lambda d: d.between(F.date_sub(first, 1), F.date_add(last, 1)))


def mend_sessions(spark: SparkSession, table: PartitionedTable, events: PartitionedTable, batch: DataFrame) -> None:
    """Bring the stored sessions up to date with ``batch``, whose events are stored in ``events`` already.

    Reads the days that these users' sessions near the batch cover. A repeated batch changes nothing.
    """
    table.create(spark)
    midnights = F.date_diff(F.col("session_end").cast("date"), "session_date").alias("midnights")
    if not table.partition_values(spark):  # the first sessions: there is nothing to mend
        table.write(sessions_of(events.read(spark)).select(*SESSIONS.names, midnights))
        return
    fresh = visits_of(batch).select("user_id", F.col("session_start").alias("_from"), F.col("session_end").alias("_to")).checkpoint()
    days = [r[0] for r in fresh.select(F.explode(F.sequence(F.col("_from").cast("date"), F.col("_to").cast("date"))).alias("day")).distinct().collect()]
    if not days:
        return
    gap = F.expr(f"INTERVAL {GAP_MINUTES} MINUTES")
    near = (F.col("_from") <= F.col("session_end") + gap) & (F.col("_to") >= F.col("session_start") - gap)
    old = table.read(spark).where(near_days(days)).join(fresh, "user_id").where(near).select(*STORED_SESSIONS.names).distinct().checkpoint()

    covered = old.select(F.explode(F.sequence("session_date", F.date_add("session_date", F.col("midnights")))).alias("day"))
    touched = covered.union(spark.createDataFrame([(d,) for d in days], "day date")).distinct()
    own = sessions_of(events.read_touched(spark, touched), fresh.select("user_id"))
    new = own.join(fresh, "user_id").where(F.col("_from").between(F.col("session_start"), F.col("session_end"))).select(
        *SESSIONS.names, midnights
    ).distinct().checkpoint()

    places = old.select(*table.partition_by).union(new.select(*table.partition_by)).distinct().checkpoint()
    replaced = old.select("user_id", "session_start").union(new.select("user_id", "session_start"))
    others = table.read_touched(spark, places).join(replaced, ["user_id", "session_start"], "left_anti").select(*new.columns)
    table.rewrite(others.checkpoint().union(new), places)


def start_sessions(events: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Maintain ``sessions``, ``web_events`` and ``quarantine`` under ``folder`` from a stream of web events.

    Exact repeats count once, whichever batch brings them. A batch that is replayed after a stop completes
    what it had begun.
    """
    spark = events.sparkSession
    work_dir(spark)
    table, stored = live_session_table(f"{folder}/sessions"), web_events_store(f"{folder}/web_events")
    quarantine = PartitionedTable(f"{folder}/quarantine", ["batch_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        e = batch.withColumn("event_ts", parse_event_time(F.col("event_time")))
        quarantine.write(e.where("event_ts IS NULL").drop("event_ts").withColumn("batch_id", F.lit(batch_id)))
        valid = e.where("event_ts IS NOT NULL").withColumn("day", F.col("event_ts").cast("date"))
        append_new(spark, stored, valid, WEB_EVENTS_STORE.names)
        mend_sessions(spark, table, stored, valid)

    return events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def web_events_stream_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``web_events`` into the session table; return its sessions."""
    run = new_run_dir(spark, "live-sessions")
    _run(start_sessions(stream_table(spark, source_dir, "web_events"), run, f"{run}/_checkpoint"))
    return live_session_table(f"{run}/sessions").read(spark).select(*SESSIONS.names)
