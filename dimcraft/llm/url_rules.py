"""URL filter lists applied as a sort-merge range join.

A host is keyed by its labels in reverse (``www.example.net`` becomes ``net.example.www.``),
so that a rule's host and all subdomains are one interval of keys. Rules and urls are sorted
together, and a sweep over the sorted keys keeps a stack of the rules whose interval is open:
intervals are nested, so the open rule of each depth is the last one that began at that depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimcraft.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host, path prefix)
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each ended by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path prefix)."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", id_col: str = "page_id", default: str = "allow",
    shards: int | None = None,
) -> DataFrame:
    """Host, path, fitting rule and verdict of every url.

    A rule fits its host and all subdomains, where the path starts with the rule's path; the
    longest fitting rule wins, and of equal ones the one with the deeper host, then the first in
    order of path and verdict. A url that no rule fits gets ``default``. A NULL url, or one
    without ``://``, has an empty host and path, which no rule fits. Rules with a NULL or empty
    host are ignored, a NULL path is empty, and repeated rules count once.

    Urls are dealt evenly over ``shards`` (default: the session's shuffle partitions), so a busy
    host is shared by all tasks; the rules, a list kept by people, go to every shard.
    """
    spark = pages.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = rules.select("verdict", F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    by_host = (
        clean.where("host <> ''")
        .select(
            host_key(F.col("host")).alias("key"),
            F.size(F.split("host", r"\.")).alias("depth"),
            F.struct(
                (-F.length("host") - F.length("path")).alias("order"), (-F.length("host")).alias("deeper"), "path", "verdict",
                F.concat("host", "path").alias("rule"),
            ).alias("entry"),
        )
        .groupBy("key", "depth").agg(F.sort_array(F.collect_set("entry")).alias("entries"))
    )
    depths = [r[0] for r in by_host.select("depth").distinct().orderBy("depth").collect()]
    url = F.col(url_col)
    hosts = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = hosts.select(
        F.pmod(F.xxhash64("page_id", "path"), F.lit(shards)).cast("int").alias("shard"), host_key(F.col("host")).alias("key"),
        F.lit(True).alias("is_url"), "page_id", "host", "path",
    ).unionByName(
        by_host.select(
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "key",
            F.lit(False).alias("is_url"), "depth", "entries",
        ),
        allowMissingColumns=True,
    )
    sweep = Window.partitionBy("shard").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    stack = {
        f"open_{d}": F.last(F.when(F.col("depth") == d, F.struct("key", "entries")), ignorenulls=True).over(sweep) for d in depths
    }
    none = F.array().cast(by_host.schema["entries"].dataType)
    fitting = [
        F.when(F.startswith(F.col("key"), F.col(f"{c}.key")), F.filter(f"{c}.entries", lambda e: F.startswith(F.col("path"), e["path"])))
        for c in stack
    ]
    best = F.array_min(F.concat(none, *[F.coalesce(f, none) for f in fitting]))
    return (
        rows.withColumns(stack).where("is_url").withColumn("best", best)
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the standing rules on the url of every page."""
    return judge_urls(read_table(spark, source_dir, "pages"), rule_table(spark, RULES))
