"""Table checks: primary keys, value domains, NULL-key quarantine and rule counts.

Parquet tables cannot enforce key or enum constraints, so these are jobs that
report violations (or raise, if the caller asks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(ValueError):
    """Raised by a check run with ``fail=True`` that found violations."""


def any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with a full key, rows with a NULL key part) - the second is the quarantine."""
    bad = any_null(keys)
    return df.where(~bad), df.where(bad)


def ingest_with_quarantine(
    df: DataFrame, keys: Sequence[str], path: str, quarantine_path: str, partition_by: str
) -> None:
    """Write the distinct rows with a full key to ``path`` (partitioned by ``partition_by``)
    and the rows with a NULL key part, as delivered, to ``quarantine_path``. Both tables are
    replaced whole, so a period that left the input leaves the table too."""
    good, bad = split_null_keys(df, keys)
    bad.write.mode("overwrite").parquet(quarantine_path)
    (
        good.dropDuplicates()
        .hint("rebalance", partition_by)
        .sortWithinPartitions(partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_by)
        .parquet(path)
    )


def key_violations(df: DataFrame, keys: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Key values that occur in more than one row or have a NULL part.

    ``n_rows`` counts rows with that key and ``n_distinct_rows`` the distinct whole
    rows among them. Two aggregations, each combined map-side before its shuffle:
    first the multiplicity of each whole row, then per key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows")
    )
    out = per_key.where((F.col("n_rows") > 1) | any_null(keys))
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    return out


def key_collisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur in more than one row or have a NULL part, with ``n_rows``."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return per_key.where((F.col("n_rows") > 1) | any_null(keys))


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Raise :class:`CheckFailed` if ``keys`` is not a unique, non-NULL key of ``df``."""
    bad = key_collisions(df, keys).limit(5).collect()
    if bad:
        raise CheckFailed(f"{what}: key {list(keys)} is not unique or has NULLs, e.g. {bad}")


def domain_violations(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``column`` outside ``labels`` (exact match), with ``n_rows``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(labels)))
        .groupBy(c.alias(column))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


def enforce(report: DataFrame, fail: bool, what: str) -> DataFrame:
    """Return ``report``; with ``fail`` raise :class:`CheckFailed` if it has any row."""
    if fail:
        sample = report.limit(5).collect()
        if sample:
            raise CheckFailed(f"{what}: {len(sample)}+ violations, e.g. {sample}")
    return report


def rule_counts(counts: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Unpivot a one-row DataFrame of per-rule counts into ``(rule, n_rows)`` rows, in ``rules`` order."""
    stack = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, n_rows)").select(
        "rule", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )
