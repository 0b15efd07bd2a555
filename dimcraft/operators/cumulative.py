"""Cumulative dimensions: one row per entity and period, with all history so far.

Two ways to build the same table:

- :func:`cumulate_step` merges the snapshot of period N-1 with the facts of
  period N (one shuffled full outer join). It is the daily/seasonal job.
- :func:`collect_history` + :func:`expand_snapshots` build every snapshot of a
  range at once: one shuffle groups each entity's facts into a sorted array, and
  each snapshot is then a narrow projection of that array. No loop over periods,
  and the output stays partitioned by the entity key, so downstream windows on
  that key (SCD change detection) need no further shuffle.

Histories are arrays, so a whole entity history must fit in one row; the
snapshot design bounds it by the number of periods times the facts per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_history(
    facts: DataFrame,
    keys: Sequence[str],
    period: str,
    fields: Sequence[str],
    order_within: Sequence[str] = (),
    history: str = "history_all",
    first: str = "first_period",
) -> DataFrame:
    """One row per key: its distinct facts as an array of structs sorted by (period, order_within).

    Struct fields are ``period``, ``order_within`` and ``fields`` in that order, so the
    natural struct ordering of ``array_sort`` gives the history order. The items are
    collected as a set, so rows delivered twice count once without a separate
    distinct (and its shuffle); repeats collapse in the map-side partial aggregate.
    """
    names = [period, *[c for c in order_within if c != period]]
    names += [c for c in fields if c not in names]
    item = F.struct(*[F.col(c) for c in names])
    return facts.groupBy(*keys).agg(
        F.array_sort(F.collect_set(item)).alias(history),
        F.min(period).alias(first),
    )


def expand_snapshots(
    collected: DataFrame,
    period_name: str,
    through: int,
    since: int | None = None,
    first: str = "first_period",
) -> DataFrame:
    """One row per key and period N, from the key's first period (or ``since``) to ``through``.

    Keys first seen after ``through`` give no row (``sequence`` would count down).
    """
    start = F.col(first) if since is None else F.greatest(F.col(first), F.lit(since))
    rows = collected.where(start <= F.lit(through))
    return rows.withColumn(period_name, F.explode(F.sequence(start, F.lit(through))))


def history_upto(history: Column, period_field: str, n: Column) -> Column:
    """Items of ``history`` whose period is at most ``n``."""
    return F.filter(history, lambda x: x[period_field] <= n)


def latest_non_null(history: Column, field: str) -> Column:
    """The ``field`` of the last item where it is not NULL, else NULL."""
    return F.try_element_at(F.filter(history, lambda x: x[field].isNotNull()), F.lit(-1))[field]


def project_items(history: Column, fields: Sequence[str]) -> Column:
    """Each item reduced to ``fields`` (in that order)."""
    return F.transform(history, lambda x: F.struct(*[x[f].alias(f) for f in fields]))


def cumulate_step(
    prev: DataFrame,
    cur: DataFrame,
    keys: Sequence[str],
    history: str,
    items: str,
    attrs: Sequence[str] = (),
    prefer: str = "new",
    from_prev: Sequence[str] = (),
    from_cur: Sequence[str] = (),
) -> DataFrame:
    """Merge snapshot N-1 (``prev``) with this period's facts (``cur``, one row per key).

    ``cur[items]`` is the array of history items the period adds. A new key starts
    its history with them, a returning key appends them, an absent key keeps its
    history. Each attribute in ``attrs`` takes the new value unless NULL
    (``prefer='new'``) or keeps the old one unless NULL (``prefer='old'``).
    The result has the keys, ``history``, ``attrs``, ``prev_<c>`` for ``from_prev``,
    ``cur_<c>`` for ``from_cur``, and ``_in_cur`` / ``_in_prev`` presence markers for
    the caller's activity and class columns.
    """
    p = prev.withColumn("_in_prev", F.lit(True)).alias("p")
    c = cur.withColumn("_in_cur", F.lit(True)).alias("c")
    j = p.join(c, list(keys), "full")
    empty = F.array().cast(prev.schema[history].dataType)
    cols = [F.col(k) for k in keys]
    cols.append(
        F.concat(F.coalesce(F.col(f"p.{history}"), empty), F.coalesce(F.col(f"c.{items}"), empty)).alias(history)
    )
    for a in attrs:
        new, old = F.col(f"c.{a}"), F.col(f"p.{a}")
        cols.append((F.coalesce(new, old) if prefer == "new" else F.coalesce(old, new)).alias(a))
    cols += [F.col(f"p.{x}").alias(f"prev_{x}") for x in from_prev]
    cols += [F.col(f"c.{x}").alias(f"cur_{x}") for x in from_cur]
    cols.append(F.coalesce(F.col("_in_cur"), F.lit(False)).alias("_in_cur"))
    cols.append(F.coalesce(F.col("_in_prev"), F.lit(False)).alias("_in_prev"))
    return j.select(*cols)


def unnest_history(snapshot: DataFrame, keys: Sequence[str], history: str) -> DataFrame:
    """One row per history item with struct fields as columns; NULL or empty gives no row."""
    return snapshot.select(*keys, F.inline(F.col(history)))


def history_ratio(snapshot: DataFrame, keys: Sequence[str], history: str, field: str, name: str) -> DataFrame:
    """Last item's ``field`` over the first item's, in double precision.

    A zero divisor is replaced by 1; a NULL on either side gives NULL. Sorted
    descending with NULLs first.
    """
    last = F.try_element_at(F.col(history), F.lit(-1))[field].cast("double")
    first = F.try_element_at(F.col(history), F.lit(1))[field].cast("double")
    ratio = last / F.when(first == 0, F.lit(1.0)).otherwise(first)
    return snapshot.select(*keys, ratio.alias(name)).orderBy(F.col(name).desc_nulls_first())


def snapshot_at(table: DataFrame, period: str, value: int, key: Sequence[tuple[str, object]] = ()) -> DataFrame:
    """The state of all (or one) entities at ``value``: a partition-pruned filter."""
    cond = F.col(period) == F.lit(value)
    for k, v in key:
        cond = cond & (F.col(k) == F.lit(v))
    return table.where(cond)
