"""Type-2 slowly changing dimensions over period snapshots.

An SCD2 version is a table of runs: per key, each maximal stretch of consecutive
snapshots with equal tracked values becomes one row ``[start, end]``, stamped with
the as-of period of the version. A row is *open* when its end equals the as-of
period, *closed* otherwise.

Tracked values are compared null-safely everywhere (``NULL`` equals ``NULL``), in
the backfill and in the increment alike, so both agree on every input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(tracked: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for t in tracked:
        cond = cond & F.col(f"{left}.{t}").eqNullSafe(F.col(f"{right}.{t}"))
    return cond


def change_flags(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    prefix: str = "previous_",
    flag: str = "change_indicator",
) -> DataFrame:
    """Adds each tracked column's previous value and a 0/1 change flag.

    A key's first snapshot (no previous period) gets 0; later ones get 1 when any
    tracked value differs null-safely from the previous snapshot.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    out = snapshots.withColumn("_prev_period", F.lag(period, 1).over(w))
    changed = F.lit(False)
    for t in tracked:
        out = out.withColumn(f"{prefix}{t}", F.lag(t, 1).over(w))
        changed = changed | ~F.col(t).eqNullSafe(F.col(f"{prefix}{t}"))
    out = out.withColumn(
        flag, F.when(F.col("_prev_period").isNull(), F.lit(0)).when(changed, F.lit(1)).otherwise(F.lit(0))
    )
    return out.drop("_prev_period")


def streaks(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    name: str = "streak_identifier",
) -> DataFrame:
    """Numbers each run of unchanged tracked values per key, from 0 (running sum of flags)."""
    flagged = change_flags(snapshots, keys, period, tracked)
    w = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(name, F.sum("change_indicator").over(w).cast("bigint"))


def scd2_backfill(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    as_of: int,
    start: str,
    end: str,
    as_of_name: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Collapses each run of snapshots up to ``as_of`` into one row.

    ``carry`` columns are descriptive and constant per key; they ride along. The two
    windows and the aggregate share the one shuffle by key (none at all when the
    snapshots already arrive partitioned by key). Tracked and carried values are
    constant within a run, so they are grouping keys and the aggregate holds only
    the two period bounds (a hash aggregate, no sort).
    """
    upto = snapshots.where(F.col(period) <= F.lit(as_of))
    s = streaks(upto, keys, period, tracked)
    return s.groupBy(*keys, "streak_identifier", *carry, *tracked).agg(
        F.min(period).alias(start),
        F.max(period).alias(end),
    ).select(*keys, *carry, *tracked, start, end, F.lit(as_of).alias(as_of_name))


def scd2_split(scd: DataFrame, end: str, as_of_name: str, name: str = "is_open") -> DataFrame:
    """Marks each row of one version as open (end = as-of) or closed."""
    return scd.withColumn(name, F.col(end) == F.col(as_of_name))


def open_rows(scd: DataFrame, end: str, as_of: int) -> DataFrame:
    return scd.where(F.col(end) == F.lit(as_of))


def closed_rows(scd: DataFrame, end: str, as_of: int) -> DataFrame:
    return scd.where(F.col(end) < F.lit(as_of))


def scd2_unchanged(
    open_: DataFrame, cur: DataFrame, keys: Sequence[str], tracked: Sequence[str], start: str, end: str,
    new_period: int, carry: Sequence[str] = (),
) -> DataFrame:
    """Open rows whose tracked values all match the new snapshot: end moves to ``new_period``."""
    j = open_.alias("o").join(cur.alias("c"), list(keys), "inner").where(_same(tracked, "o", "c"))
    return j.select(
        *keys, *[F.col(f"o.{c}") for c in carry], *[F.col(f"o.{t}") for t in tracked],
        F.col(f"o.{start}").alias(start), F.lit(new_period).alias(end),
    )


def scd2_changed(
    open_: DataFrame, cur: DataFrame, keys: Sequence[str], tracked: Sequence[str], start: str, end: str,
    new_period: int, carry: Sequence[str] = (),
) -> DataFrame:
    """Keys with any difference give two rows: the old interval as it was, and a new one-period one."""
    j = open_.alias("o").join(cur.alias("c"), list(keys), "inner").where(~_same(tracked, "o", "c"))
    old = F.struct(
        *[F.col(f"o.{c}").alias(c) for c in carry], *[F.col(f"o.{t}").alias(t) for t in tracked],
        F.col(f"o.{start}").alias(start), F.col(f"o.{end}").alias(end),
    )
    new = F.struct(
        *[F.col(f"c.{c}").alias(c) for c in carry], *[F.col(f"c.{t}").alias(t) for t in tracked],
        F.lit(new_period).alias(start), F.lit(new_period).alias(end),
    )
    return j.select(*keys, F.inline(F.array(old, new)))


def scd2_new(
    open_: DataFrame, cur: DataFrame, keys: Sequence[str], tracked: Sequence[str], start: str, end: str,
    new_period: int, carry: Sequence[str] = (),
) -> DataFrame:
    """Keys of the snapshot with no open row start a one-period interval."""
    return cur.join(open_, list(keys), "left_anti").select(
        *keys, *carry, *tracked, F.lit(new_period).alias(start), F.lit(new_period).alias(end),
    )


def scd2_step(
    scd: DataFrame,
    cur: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    start: str,
    end: str,
    as_of_name: str,
    prev_period: int,
    new_period: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The next version of the history from version ``prev_period`` and the ``new_period`` snapshot.

    Closed rows pass through without a shuffle. Open rows and the snapshot meet in
    one full outer join that emits one or two rows per key:

    - open and unchanged: the open row with its end moved to ``new_period``;
    - open and changed: the open row as it was, plus a new one-period row;
    - snapshot only: a new one-period row;
    - open only (key missing from the snapshot): the open row unchanged.
    """
    version = scd.where(F.col(as_of_name) == F.lit(prev_period))
    closed = closed_rows(version, end, prev_period)
    o = open_rows(version, end, prev_period).withColumn("_o", F.lit(True)).alias("o")
    c = cur.select(*keys, *carry, *tracked).withColumn("_c", F.lit(True)).alias("c")
    j = o.join(c, list(keys), "full")
    in_o, in_c = F.col("o._o").isNotNull(), F.col("c._c").isNotNull()
    same = _same(tracked, "o", "c")

    def row(src: str, s: Column, e: Column) -> Column:
        return F.struct(
            *[F.col(f"{src}.{x}").alias(x) for x in carry],
            *[F.col(f"{src}.{t}").alias(t) for t in tracked],
            s.alias(start), e.alias(end),
        )

    np_ = F.lit(new_period)
    old_as_is = row("o", F.col(f"o.{start}"), F.col(f"o.{end}"))
    extended = row("o", F.col(f"o.{start}"), np_)
    fresh = row("c", np_, np_)
    rows = (
        F.when(in_o & in_c & same, F.array(extended))
        .when(in_o & in_c, F.array(old_as_is, fresh))
        .when(in_c, F.array(fresh))
        .otherwise(F.array(old_as_is))
    )
    merged = j.select(*keys, F.inline(rows))
    out_cols = [*keys, *carry, *tracked, start, end]
    return (
        merged.select(*out_cols)
        .unionByName(closed.select(*out_cols))
        .withColumn(as_of_name, F.lit(new_period))
    )
