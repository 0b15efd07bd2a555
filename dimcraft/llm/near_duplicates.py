"""N-gram Jaccard join of documents by MinHash banding.

Documents are sets of word n-grams. Texts with equal sets are one class from the start. The
bands of a class's MinHash signature are shuffled by their hash, and classes that share a band
are candidates. Candidates that hang together are compared in one place on their full n-gram
sets, in blocks of bounded size, where links are counted instead of listed: a group of a
thousand near copies gives a thousand rows, not half a million pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.llm.tables import read_table
from dimcraft.llm.text_arrays import span_keys, text_blocks, word_spans
from dimcraft.operators.graph import connected_components
from dimcraft.sources.tables import work_dir

def band_counts(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows a band: the most rows with which a pair at ``threshold`` shares a band with at least ``recall``."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def word_keys(column: pa.Array) -> Iterator[np.ndarray]:
    """For every text in order, a hash of each of its words in lower case; in scripts without spaces, of each letter."""
    parts: list[np.ndarray] = []
    at = 0
    for block in text_blocks(pc.utf8_lower(column.fill_null(""))):
        starts, ends = word_spans(block, single=True)
        keys = span_keys(block.data, starts, ends - starts)
        cut = np.searchsorted(starts, block.bounds)
        for k, row in enumerate(block.rows.tolist()):
            if row != at:
                yield np.concatenate(parts)
                at, parts = row, []
            parts.append(keys[cut[k] : cut[k + 1]])
    if parts:
        yield np.concatenate(parts)


def word_ngrams(keys: np.ndarray, width: int) -> np.ndarray:
    """The sorted set of hashes of ``width`` words in a row; all words of a shorter text are one n-gram."""
    if not len(keys):
        return keys
    width = min(width, len(keys))
    grams = np.zeros(len(keys) - width + 1, np.uint64)
    for k in range(width):
        grams = (grams ^ keys[k : k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(31)
    return np.unique(grams)


def signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``id``, number of n-grams, a fingerprint of the set, and a hash for each band."""
    random = np.random.default_rng(1)
    factor = random.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    shift = random.integers(0, 1 << 32, bands * rows, np.uint32)
    mix = random.integers(0, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, hashes = [], [], []
            for keys in word_keys(batch.column("text")):
                grams = word_ngrams(keys, width)
                low = np.full(bands * rows, 2**32 - 1, np.uint32)
                for k in range(0, len(grams), 1024):  # bounded memory for the longest texts
                    part = (grams[k : k + 1024] >> np.uint64(32)).astype(np.uint32)
                    np.minimum(low, (factor[:, None] * part + shift[:, None]).min(axis=1), out=low)
                sizes.append(len(grams))
                prints.append(np.array([grams.sum(), ((grams >> np.uint64(7)) * grams).sum()], np.uint64).tobytes())
                hashes.append(((low.reshape(bands, rows) + np.uint64(1)) * mix).sum(axis=1).view(np.int64) ^ np.arange(bands))
            flat = pa.array(np.concatenate(hashes) if hashes else np.empty(0, np.int64))
            ends = pa.array(np.arange(len(hashes) + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                ["id", "size", "print", "bands"],
            )

    return docs.select("id", "text").mapInArrow(sign, "id long, size long, print binary, bands array<long>")


def ngram_sets(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` with the n-gram set of ``text``, as bytes, in its place."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([word_ngrams(keys, width).tobytes() for keys in word_keys(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [grams if name == "text" else batch.column(name) for name in batch.schema.names],
                ["grams" if name == "text" else name for name in batch.schema.names],
            )

    return docs.mapInArrow(convert, ", ".join("grams binary" if c == "text" else f"{c} {t}" for c, t in docs.dtypes))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share."""
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = np.bincount(column, minlength=len(grams))[column] > 1  # the others are in one set only
    row, column = row[often], np.unique(column[often], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        marks = np.zeros((len(sets), width), np.float32)
        marks[row[a:b], column[a:b] - first] = 1
        out += marks @ marks.T
    return out


def link_block(ids: np.ndarray, copies: np.ndarray, side: np.ndarray, sets: list[np.ndarray], threshold: float) -> pd.DataFrame:
    """For each class of a block: its number of linked documents, and one class that it hangs together with.

    ``side`` is 0 or 1 where two blocks meet, of which only pairs across count, else -1.
    """
    size = np.array([len(s) for s in sets])
    common = common_counts(sets)
    linked = common >= threshold * (size[:, None] + size - common) - 1e-6
    np.fill_diagonal(linked, False)
    if side[0] >= 0:
        linked &= side[:, None] != side
    label = np.arange(len(ids))
    while True:  # the smallest position that can be reached over links
        lower = np.minimum(label, np.where(linked, label, len(ids)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return pd.DataFrame({"id": ids, "links": linked @ copies, "near": ids[label]})
        label = lower


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: float = 0.8,
    recall: float = 0.999, block: int = 512,
) -> DataFrame:
    """One row per id: ``class_id``, the smallest id that links lead to, and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of ``width`` words in a row is
    at least ``threshold``; ``n_links`` counts all documents linked to this one, copies included. A
    pair right at the threshold is found with probability ``recall``, closer ones more surely. Case
    and punctuation don't count, and in scripts without spaces each letter is a word. A text without a word, or NULL, has no link. Repeated
    rows count as copies; if an id comes with several texts, one of them is compared. Rows with a
    NULL id are left out, and ids are integers. Work in a group of near copies that all differ grows with its square.
    """
    work_dir(docs.sparkSession)
    bands, rows = band_counts(threshold, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    signed = signatures(texts, width, bands, rows).checkpoint()
    classes = (
        signed.where("size > 0").groupBy("size", "print")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"))
    ).checkpoint()
    banded = classes.select(F.col("first").alias("node"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Every class is tied to the first of its hubs, and so are its other hubs: as connected, with few distinct ties.
    hubs = banded.join(shared, "band").groupBy("node").agg(F.min("hub").alias("dst"), F.collect_set("hub").alias("hubs"))
    meet = hubs.select(F.explode(F.array_union("hubs", F.array("node"))).alias("src"), "dst").distinct().checkpoint()
    groups = connected_components(meet.select(F.col("src").alias("node")), meet).withColumnRenamed("node", "id")

    # A group of more than a block is cut in parts, and each two of its parts meet in a task of their own.
    members = groups.join(classes.select(F.col("first").alias("id"), "copies", "size"), "id")
    parts = F.greatest(F.ceil(F.count("*") / block), F.ceil(F.sum("size") / (2000 * block))).cast("int")
    members = members.join(members.groupBy("component").agg(parts.alias("parts")), "component").join(texts, "id")
    members = ngram_sets(members.select("id", "component", "parts", "copies", "text"), width)
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tasks = members.withColumn("own", own).withColumn("other", other).select(
        "id", "component", "copies", "grams", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
    )
    # Small groups share a task.
    spread = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby(["component", "a", "b"], sort=False).indices.items():
            part = rows.iloc[group].drop_duplicates("id")
            sets = [np.frombuffer(g, np.uint64) for g in part["grams"]]
            out.append(link_block(part["id"].to_numpy(), part["copies"].to_numpy(), part["side"].to_numpy(), sets, threshold))
        return pd.concat(out)

    linked = (
        tasks.groupBy(F.pmod(F.xxhash64("component", "a", "b"), F.lit(spread)).alias("task"))
        .applyInPandas(compare, "id long, links long, near long").checkpoint()
    )
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    tied = linked.where("id <> near").select(F.col("id").alias("src"), F.col("near").alias("dst"))
    joined = connected_components(tied.select(F.col("src").alias("node")).union(tied.select("dst")), tied)
    named = (
        classes.select("size", "print", F.col("first"), "copies")
        .join(links.withColumnRenamed("id", "first"), "first", "left")
        .join(joined.select(F.col("node").alias("first"), "component"), "first", "left")
        .select("size", "print", F.coalesce("component", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return signed.select("id", "size", "print").join(named, ["size", "print"], "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
