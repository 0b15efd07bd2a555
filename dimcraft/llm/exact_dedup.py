"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition is one run of digests. In each round, ``fan_in`` neighbouring runs
are merged: entries of the same digest meet, and the smallest document id and the number
of copies go on to the next round. A text that fills a third of the corpus therefore never
reaches one task as more than one entry per merged run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.llm.tables import read_table
from dimcraft.sources.tables import work_dir


def normalised_text(text: Column) -> Column:
    """``text`` with each run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merge_runs(entries: DataFrame, runs: int, fan_in: int = 16) -> DataFrame:
    """Merge digest entries ``(run, digest, proof, first, copies)`` into one per text.

    A round groups by (merged run, digest): Spark sorts each side of the exchange and merges
    adjacent equal digests, before it and after it. ``proof`` is a second, independent hash
    with the length; two entries merge only if it agrees too.
    """
    rounds = max(1, math.ceil(math.log(max(runs, 2), fan_in)))
    for _ in range(rounds):
        entries = (
            entries.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", "digest", "proof")
            .agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
        )
    return entries.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16) -> DataFrame:
    """For each row of ``docs``: the smallest id with an equal text, the group's size, and whether it stays.

    Texts are equal if they are identical once each run of white space is one space. NULL and
    empty texts are equal to each other. Rows with a NULL id stay only where no row of the
    group has an id; rows that repeat the smallest id all stay. Other columns are ignored.
    """
    work_dir(docs.sparkSession)
    text = normalised_text(F.col(text_col))
    digests = docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(text, 256).alias("digest"),
        F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("chars")).alias("proof"),
        F.spark_partition_id().alias("run"),
    ).checkpoint()
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    entries = digests.select(
        "run", "digest", "proof",
        F.struct(F.col("doc_id").isNull().alias("none"), "doc_id").alias("first"),  # an id comes before NULL
        F.lit(1).cast("long").alias("copies"),
    )
    shared = merge_runs(entries, runs, fan_in).where("copies > 1")
    found = digests.join(
        shared.select("digest", "proof", F.col("first.doc_id").alias("first_id"), "copies"), ["digest", "proof"], "left"
    )
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))
