"""Compact summaries of web activity: recent days packed into bits, daily user sketches, and device owners.

``activity_bits`` holds a user's last 32 days in one number: the lowest bit is the row's own day,
the next one the day before. Counting bits answers weekly and monthly questions without a list of dates.

A daily sketch estimates distinct users in a fixed size. Sketches of several days unite without
counting anybody twice, so 31 of them answer every period of a month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimcraft.plans import activity
from dimcraft.plans.activity import MONTH_END, MONTH_START
from dimcraft.sources.raw import read_raw
from dimcraft.sources.tables import PartitionedTable, new_run_dir, work_dir

KEPT_DAYS = 32
BITS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("activity_bits", T.LongType()), T.StructField("date", T.DateType())])
SKETCHES = T.StructType([T.StructField("sketch", T.BinaryType()), T.StructField("date_active", T.DateType())])
#: 2 ** 17 registers, 128 KB a day: a relative standard error of 0.3 %.
SKETCH_SIZE = 17


# ---------------------------------------------------------------- days as bits

def pack_days(days: Column, date: Column) -> Column:
    """The ``KEPT_DAYS`` days that end on ``date`` as bits, from an array of different active days."""
    recent = F.filter(days, lambda d: F.date_diff(date, d).between(0, KEPT_DAYS - 1))
    one = F.lit(1).cast("bigint")
    return F.aggregate(recent, F.lit(0).cast("bigint"), lambda bits, d: bits + F.call_function("shiftleft", one, F.date_diff(date, d)))


def days_in(bits: Column, last: int, skip: int = 0) -> Column:
    """Active days among the ``last`` days, not counting the latest ``skip``."""
    return F.bit_count(bits.bitwiseAND(F.lit(((1 << last) - 1) << skip).cast("bigint")))


def bits_table(path: str) -> PartitionedTable:
    return PartitionedTable(path, ["date"], BITS)


def packed_datelists(cumulated: DataFrame) -> DataFrame:
    """``users_cumulated`` rows with their list of dates packed into bits."""
    return cumulated.select("user_id", pack_days(F.col("dates_active"), F.col("date")).alias("activity_bits"), "date")


def advance_bits(spark: SparkSession, source_dir: str, path: str, day: dt.date) -> None:
    """Write ``day`` from the packed row of the day before and the users active on ``day``: one shift for each user."""
    table = bits_table(path)
    table.create(spark)
    before = table.read(spark).where(F.col("date") == F.lit(day - dt.timedelta(days=1))).select("user_id", "activity_bits")
    events = activity.events_of_days(read_raw(spark, source_dir, "web_events"), day, first=day)
    today = activity.active_pairs(events).where(F.col("day") == F.lit(day)).select("user_id", F.lit(1).alias("_today"))
    shifted = F.coalesce("activity_bits", F.lit(0)) * 2 + F.coalesce("_today", F.lit(0))
    table.write(before.join(today, "user_id", "full").select(
        "user_id", shifted.bitwiseAND(F.lit((1 << KEPT_DAYS) - 1).cast("bigint")).alias("activity_bits"), F.lit(day).alias("date")
    ))


def users_datelist_bits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's recent days as bits for every day, with weekly and monthly activity and retention read from them."""
    packed = packed_datelists(activity.users_cumulated_backfill(spark, source_dir))
    bits = F.col("activity_bits")
    return packed.select(
        "user_id", "date", "activity_bits", days_in(bits, 7).alias("active_days_7"), days_in(bits, 28).alias("active_days_28"),
        ((days_in(bits, 7) > 0) & (days_in(bits, 7, skip=7) > 0)).alias("retained_week"),
    )


# ---------------------------------------------------------------- users of any period

def sketch_table(path: str) -> PartitionedTable:
    return PartitionedTable(path, ["date_active"], SKETCHES)


def add_to_sketches(spark: SparkSession, path: str, events: DataFrame) -> None:
    """Add the users of ``events`` to the stored daily sketches; only the events' own days are rewritten.

    A user who is in a sketch already changes nothing, so events may come late or again.
    """
    work_dir(spark)
    table = sketch_table(path)
    table.create(spark)
    new = activity.counted(events).groupBy(F.col("day").alias("date_active")).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("sketch")).checkpoint()
    both = new.unionByName(table.read_touched(spark, new)).groupBy("date_active").agg(F.hll_union_agg("sketch").alias("sketch"))
    table.write(both.checkpoint())


def users_of_periods(spark: SparkSession, path: str, start: dt.date = MONTH_START, end: dt.date = MONTH_END) -> DataFrame:
    """Estimated distinct users of every period within ``[start, end]``, from the stored sketches alone.

    For each first day the sketches of the following days are united one after the other.
    """
    def days(a: Column, b: Column) -> Column:
        return F.explode(F.sequence(a, b, F.expr("INTERVAL 1 DAY")))

    first, last = F.lit(start), F.lit(end)
    spine = spark.range(1).select(days(first, last).alias("to_date"))
    daily = spine.join(sketch_table(path).read(spark).withColumnRenamed("date_active", "to_date"), "to_date", "left")
    periods = daily.select(days(first, F.col("to_date")).alias("from_date"), "to_date", "sketch")
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select("from_date", "to_date", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("est_users"))


def active_users_any_period_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active users of every period of the month."""
    path = f"{new_run_dir(spark, 'sketches')}/daily_users"
    add_to_sketches(spark, path, read_raw(spark, source_dir, "web_events"))
    return users_of_periods(spark, path)


# ---------------------------------------------------------------- device owners

def device_owners(events: DataFrame) -> DataFrame:
    """Devices whose known events all carry one user: ``device_id`` and ``owner``."""
    users = events.where("device_id IS NOT NULL AND user_id IS NOT NULL").groupBy("device_id").agg(
        F.min("user_id").alias("owner"), F.max("user_id").alias("_other")
    )
    return users.where("owner = _other").drop("_other")


def web_users_identity_stitch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's known events a day, and anonymous ones recovered from devices that only this user has.

    Events are counted per day, user and device before the join, so a busy device is one row a day.
    """
    events = activity.web_events_parse_quarantine(spark, source_dir)
    daily = events.groupBy("user_id", "device_id", F.col("event_ts").cast("date").alias("date_active")).agg(F.count(F.lit(1)).alias("_n"))
    known = F.col("user_id").isNotNull()
    recovered = daily.where(~known).join(device_owners(events), "device_id").select(
        F.col("owner").alias("user_id"), "date_active", F.lit(0).alias("_known"), F.col("_n").alias("_recovered")
    )
    both = daily.where(known).select("user_id", "date_active", F.col("_n").alias("_known"), F.lit(0).alias("_recovered")).unionByName(recovered)
    return both.groupBy(F.col("user_id").cast("string").alias("user_id"), "date_active").agg(
        F.sum("_known").cast("bigint").alias("known_events"), F.sum("_recovered").cast("bigint").alias("recovered_events")
    )
