"""Row deduplication with a caller-supplied total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep one whole row per ``keys``: the first in ``order_by``.

    Written as ``row_number() = 1`` so Catalyst inserts a ``WindowGroupLimit`` that
    drops losing rows on the map side, before the shuffle; a hot key therefore ships
    only one row per task. The order must be total (or ties identical) for a
    deterministic result, which is why ``dropDuplicates`` is not used here.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_dedup_rn", F.row_number().over(w)).where("_dedup_rn = 1").drop("_dedup_rn")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once, for tables in which most rows occur once.

    Looking for repeats before the shuffle would drop few rows and hold all those of a
    scanned file split in memory, however large it is; so rows are shuffled first.
    """
    return df.repartition(*df.columns).dropDuplicates()
