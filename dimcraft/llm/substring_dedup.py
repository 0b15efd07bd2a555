"""Removal of long strings that occur elsewhere in the corpus, by suffix sorting.

Every string of ``length`` bytes contains one anchor: of all its short grams, the one with the
smallest hash. Equal strings have equal anchors, so it is enough to compare the strings that
share one. Strings next to each other in a text mostly have the same anchor and travel as one
segment. Equal segments are counted; the suffixes that begin in the different segments of an
anchor are sorted, and neighbours with ``length`` common bytes are the repeats.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimcraft.llm.tables import read_table
from dimcraft.llm.text_arrays import column_bytes
from dimcraft.sources.tables import work_dir

GRAM = 32
CHUNK = 1 << 20
LONGEST = 4096
TIES = 1 << 16


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    n = len(data) - GRAM + 1
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    out = np.zeros(n, np.uint64)
    for k in range(0, GRAM, 8):
        out ^= words[k : k + n]
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, from running minima of blocks in both directions."""
    n = len(values)
    blocks = np.full((-(-n // width), width), 2**64 - 1, np.uint64)
    blocks.ravel()[:n] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def segments(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings whose anchors have one hash, at most ``LONGEST`` strings each.

    For each run: the anchor's hash, a hash of the run's bytes, its start, its number of strings, and
    whether its anchor stands at several places, as in repetitive text, so that the run may repeat itself.
    """
    parts = []
    for first in range(0, len(text) - length + 1, CHUNK):
        part = text[first : first + CHUNK + length - 1]
        hashes = gram_hashes(part)
        place = np.uint64((1 << 21) - 1)
        at = (window_minimum((hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), length - GRAM + 1) & place).astype(np.int64)
        anchor = hashes[at].view(np.int64)
        new = np.diff(anchor, prepend=~anchor[0]) != 0
        string = np.arange(len(at))
        start = np.flatnonzero((string - np.maximum.accumulate(np.where(new, string, 0))) % LONGEST == 0)
        last = np.append(start[1:], len(at)) - 1
        prints = [xxhash.xxh3_64_intdigest(part[a : b + length].data) for a, b in zip(start.tolist(), last.tolist())]
        parts.append((anchor[start], np.array(prints, np.uint64).view(np.int64), start + first, last - start + 1, (at[start] != at[last]).astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64),) * 5


def sort_strings(joined: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """``starts`` in order of the strings up to ``stops``: by the first eight bytes, then ties by the whole string.

    Ties are compared in batches, so that only a batch of strings exists at a time.
    """
    words = np.ndarray((len(joined),), ">u8", joined + b"\0" * 8, strides=(1,))[starts].astype(np.uint64)
    beyond = (8 * np.maximum(8 - (stops - starts), 0)).astype(np.uint64)
    words = np.where(beyond < 64, words >> np.minimum(beyond, 63) << np.minimum(beyond, 63), np.uint64(0))
    order = np.argsort(words, kind="stable")
    words = words[order]
    same = words[1:] == words[:-1]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    cuts = np.flatnonzero(words[tied][1:] != words[tied][:-1]) + 1
    at = 0
    while at < len(tied):
        later = np.searchsorted(cuts, at + TIES)
        end = int(cuts[later]) if later < len(cuts) else len(tied)
        batch = order[tied[at:end]]
        keys = [joined[a:b] for a, b in zip(starts[batch].tolist(), stops[batch].tolist())]
        order[tied[at:end]] = batch[np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)]
        at = end
    return starts[order]


def sort_suffixes(texts: list[bytes], counts: list[int], length: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """The suffixes that begin in the first ``counts[i]`` bytes of ``texts[i]``, in order of their first ``length`` bytes.

    Two-stage sorting: only suffixes smaller than their successor are compared. A suffix larger than
    its successor follows from it: a scan over the buckets of first bytes, from the smallest on, meets
    the successors in order and appends what precedes them to its own bucket. Returns the sorted
    positions in the joined texts, each text's start, and the joined texts.
    """
    joined = b"\0".join(texts) + b"\0"
    size = np.array([len(t) for t in texts])
    begin = np.cumsum(size + 1) - size - 1
    symbol = np.frombuffer(joined, np.uint8).astype(np.int16) + 1
    end = begin + size
    symbol[end] = 0  # the end of a text is smaller than any byte
    n = len(symbol)
    # Whether each suffix is smaller than its successor: the next different byte decides.
    differs = np.flatnonzero(symbol[1:] != symbol[:-1])
    following = differs[np.minimum(np.searchsorted(differs, np.arange(n)), len(differs) - 1)]
    small = symbol[following] < symbol[np.minimum(following + 1, n - 1)]
    small[end] = True
    # Beyond the wanted suffixes, each text takes part up to the next one that is compared.
    compared = np.flatnonzero(small)
    last = compared[np.searchsorted(compared, begin + np.array(counts) - 1)]
    wanted = np.zeros(n + 1, np.int32)
    np.add.at(wanted, begin, 1)
    np.add.at(wanted, last + 1, -1)
    wanted = np.cumsum(wanted[:-1]) > 0
    seeds = np.flatnonzero(small & wanted)
    stop = np.minimum(seeds + length, end[np.searchsorted(end, seeds)])
    seeds = sort_strings(joined, seeds, stop)
    seeds = seeds[np.argsort(symbol[seeds], kind="stable")]  # ends first, whatever byte stands there
    cuts = np.searchsorted(symbol[seeds], np.arange(258))

    buckets: list[list[np.ndarray]] = [[] for _ in range(257)]
    order: list[np.ndarray] = []

    def induce(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[wanted[before] & ~small[before]]
        value = symbol[before]
        before = before[np.argsort(value, kind="stable")]
        bounds = np.cumsum(np.bincount(value, minlength=257))
        for v in np.unique(value).tolist():
            buckets[v].append(before[bounds[v - 1] if v else 0 : bounds[v]])

    for value in range(257):
        while buckets[value]:  # a run of one byte fills its own bucket
            found = np.concatenate(buckets[value])
            buckets[value] = []
            order.append(found)
            induce(found)
        order.append(seeds[cuts[value] : cuts[value + 1]])
        induce(order[-1])
    return np.concatenate(order), begin, joined


def repeated_starts(texts: list[bytes], counts: list[int], length: int) -> list[np.ndarray]:
    """For each text, which of its first ``counts[i]`` bytes begin a string of ``length`` that also begins elsewhere."""
    order, begin, joined = sort_suffixes(texts, counts, length)
    text = np.searchsorted(begin, order, "right") - 1
    order = order[order - begin[text] < np.array(counts)[text]]
    places = order.tolist()
    same = np.array([joined[a : a + length] == joined[b : b + length] for a, b in zip(places, places[1:])], bool)
    repeats = np.zeros(len(joined), bool)
    repeats[order[:-1][same]] = True
    repeats[order[1:][same]] = True
    return [repeats[b : b + c] for b, c in zip(begin.tolist(), counts)]


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true flags."""
    edge = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edge[::2], edge[1::2]


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, task_bytes: int = 4_000_000,
    most_kinds: int = 20_000,
) -> DataFrame:
    """One row per row of ``docs`` with what is left after removing every repeated string of ``length`` bytes.

    A byte is removed if it lies in a string of ``length`` UTF-8 bytes of its text that also begins
    anywhere else, in the same text or another one; all texts are judged as they come. Returns the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256`` (of the bytes left). NULL
    and shorter texts lose nothing. A repeated row is a copy, so all of its text goes. Ids may be NULL or
    come with several texts. Other columns are ignored. Tasks sort about ``task_bytes`` of text; an
    anchor with more than ``most_kinds`` different segments has its strings counted by digest instead.
    """
    spark = docs.sparkSession
    work_dir(spark)
    # Both joins with the texts below belong to one job and have the same key, so the texts are shuffled once.
    texts = docs.select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("key"), F.col(text_col).alias("text")
    )
    key_type = texts.schema["key"].dataType.simpleString()
    id_type = texts.schema["key"].dataType["id"].dataType.simpleString()
    parts = ["anchor", "print", "start", "count", "folded"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            rows = [segments(data[a:b], length) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            lists = zip(*rows) if rows else [[]] * len(parts)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], ["key", *parts])

    marked = texts.mapInArrow(mark, f"key {key_type}, " + ", ".join(f"{p} array<long>" for p in parts)).checkpoint()
    placed = marked.select("key", F.explode(F.arrays_zip(*parts)).alias("s")).select("key", "s.*")
    # Only segments whose anchor stands elsewhere too can hold repeats.
    shared = (
        placed.groupBy("anchor").agg(F.count("*").alias("n"), F.max("folded").alias("f"), (F.min("print") < F.max("print")).alias("varied"))
        .where("n > 1 OR f > 0").select("anchor", "varied").checkpoint()
    )
    different = (
        placed.join(shared, "anchor").groupBy("anchor", "print")
        .agg(F.count("*").alias("times"), F.max("varied").alias("varied"), F.min(F.struct("key", "start", "count")).alias("example")).checkpoint()
    )
    unsure = different.where("varied OR times = 1")  # others repeat as a whole
    crowded = unsure.groupBy("anchor").count().where(F.col("count") > most_kinds).select("anchor").checkpoint()
    some_crowded = not crowded.isEmpty()
    compared = unsure.join(crowded, "anchor", "left_anti") if some_crowded else unsure
    total = compared.agg(F.sum(F.col("example.count") + length)).first()[0] or 0
    tasks = max(1, math.ceil(total / task_bytes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for row, wanted in enumerate(batch.column("parts").to_pylist()):
                at = int(offsets[row])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array([p[c] for p in wanted], pa.int64()) for c in ("anchor", "print", "count")),
                        pa.array([data[at + p["start"] : at + p["start"] + p["count"] + length - 1].tobytes() for p in wanted], pa.binary()),
                    ],
                    ["anchor", "print", "count", "bytes"],
                )

    def with_bytes(wanted: DataFrame) -> DataFrame:
        lists = wanted.select("anchor", "print", "example.*").groupBy("key").agg(F.collect_list(F.struct("anchor", "print", "start", "count")).alias("parts"))
        return texts.join(lists, "key").mapInArrow(cut, "anchor long, print long, count long, bytes binary")

    def digest_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = row["count"]
                digests = [xxhash.xxh3_128_digest(row["bytes"][k : k + length]) for k in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["anchor"]] * n, pa.int64()), pa.array([row["print"]] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array(digests, pa.binary())],
                    ["anchor", "print", "first", "digest"],
                )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["anchor", "print"])
        found = [runs_of(flags) for flags in repeated_starts(rows["bytes"].tolist(), rows["count"].tolist(), length)]
        out = rows[["anchor", "print"]].assign(first=[f[0] for f in found], last=[f[1] for f in found])
        return out[[len(f[0]) > 0 for f in found]]

    sorted_out = (
        with_bytes(compared)
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
        .applyInPandas(compare, "anchor long, print long, first array<long>, last array<long>")
    )
    whole = different.where("times > 1").select(
        "anchor", "print", F.array(F.lit(0).cast("long")).alias("first"), F.array("example.count").alias("last")
    )
    repeats = sorted_out.unionByName(whole)
    if some_crowded:
        # Too many segments to sort in one task: count their strings one by one, over all tasks.
        strings = with_bytes(unsure.join(crowded, "anchor", "left_semi")).mapInArrow(digest_strings, "anchor long, print long, first long, digest binary")
        strings = strings.distinct().checkpoint()
        again = strings.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
        repeats = repeats.unionByName(strings.join(again, "digest").select("anchor", "print", F.array("first").alias("first"), F.array(F.col("first") + 1).alias("last")))
    spans = placed.join(repeats, ["anchor", "print"]).select("key", F.explode(F.arrays_zip("first", "last")).alias("r"), "start").groupBy("key").agg(
        F.collect_set(F.struct((F.col("start") + F.col("r.first")).alias("a"), (F.col("start") + F.col("r.last") + length - 1).alias("b"))).alias("spans")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            rows = []
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                text = data[int(offsets[row]) : int(offsets[row + 1])]
                change = np.zeros(len(text) + 1, np.int32)
                np.add.at(change, [s["a"] for s in spans or []], 1)
                np.add.at(change, [s["b"] for s in spans or []], -1)
                gone = np.cumsum(change[:-1]) > 0
                rows.append((len(text), int(gone.sum()), len(runs_of(gone)[0]), hashlib.sha256(text[~gone].tobytes()).hexdigest()))
            size, removed, runs, digest = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").field("id"), *(pa.array(x, pa.int64()) for x in (size, removed, runs)), pa.array(digest, pa.string())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    left = texts.join(spans, "key", "left").mapInArrow(remove, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return left.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that stand elsewhere too."""
    return remove_repeats(read_table(spark, source_dir, "documents"))
