"""Ranked lexical search of many queries at once over all documents.

A document's score for a query is a sum over the query's terms, and queries share terms. Sets of
terms that several queries have in common are mined first: neighbouring terms that occur together
in more than one query become one node, and neighbouring nodes again, round by round. In every
document each node's sum is computed once, from two earlier ones, and a query adds up the few
nodes that are left of it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from dimcraft.llm.tables import read_table
from dimcraft.llm.text_arrays import PAD, Block, span_keys, text_blocks
from dimcraft.sources.tables import work_dir

#: Terms consist of ASCII digits and letters and all characters beyond ASCII; only A-Z are lower-cased.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

#: Sums held at a time for a group of documents.
MOST_SUMS = 1 << 22


@dataclass
class SharedSums:
    """Sums that queries share. Nodes ``0 .. terms - 1`` are terms; each level adds one node for each pair of earlier ones.

    Query ``i`` is the sum of ``nodes[starts[i] : starts[i + 1]]``.
    """

    terms: int
    levels: list[np.ndarray]
    nodes: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return self.terms + sum(len(pairs) for pairs in self.levels)

    def evaluate(self, sums: np.ndarray) -> np.ndarray:
        """Score of each query in each document, from ``sums`` with the terms' rows filled in."""
        at = self.terms
        for pairs in self.levels:
            np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[at : at + len(pairs)])
            at += len(pairs)
        return np.add.reduceat(sums[self.nodes], self.starts, axis=0)


def shared_sums(queries: list[list[int]], terms: int) -> SharedSums:
    """Mine what ``queries``, lists of different term numbers and none empty, have in common.

    Terms stand in one order in all queries, the commonest first and terms of the same queries side
    by side, so that common sets become common runs. Of two overlapping pairs the more frequent is joined.
    """
    holders: dict[int, list[int]] = {}
    for number, query in enumerate(queries):
        for term in query:
            holders.setdefault(term, []).append(number)
    queries = [sorted(q, key=lambda t: (-len(holders[t]), holders[t], t)) for q in queries]
    levels, size = [], terms
    while True:
        common = Counter(pair for q in queries for pair in zip(q, q[1:]))
        joined: dict[tuple[int, int], int] = {}
        for q in queries:
            rest, k = [], 0
            while k < len(q):
                n = common[q[k], q[k + 1]] if k + 1 < len(q) else 0
                if n > 1 and (k + 2 == len(q) or n >= common[q[k + 1], q[k + 2]]):
                    rest.append(joined.setdefault((q[k], q[k + 1]), size + len(joined)))
                    k += 2
                else:
                    rest.append(q[k])
                    k += 1
            q[:] = rest
        if not joined:
            break
        levels.append(np.array(list(joined)))
        size += len(joined)
    starts = np.cumsum([0, *(len(q) for q in queries)])[:-1]
    return SharedSums(terms, levels, np.array([n for q in queries for n in q]), starts)


def term_keys(terms: list[str]) -> np.ndarray:
    """The 64-bit hash of each term."""
    texts = [t.encode() for t in terms]
    lengths = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts) + bytes(PAD), np.uint8)
    return span_keys(data, np.cumsum(lengths) - lengths, lengths)


def term_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes of a block, and the start and end of each of its terms."""
    data = FOLD[block.data]
    inside = np.concatenate([[False], IN_TERM[data[: block.size]], [False]])
    apart = ~(inside[1:] & inside[:-1])
    apart[block.bounds] = True
    return data, np.flatnonzero(inside[1:] & apart), np.flatnonzero(inside[:-1] & apart)


def term_counts(texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; and row, term and count of the terms in ``keys`` (sorted) that a text holds."""
    lengths, cells, counts = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for block in text_blocks(texts):
        data, starts, ends = term_spans(block)
        rows = block.rows[np.searchsorted(block.bounds, starts, "right") - 1]
        lengths += np.bincount(rows, minlength=len(texts))
        own = span_keys(data, starts, ends - starts)
        term = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        known = keys[term] == own
        cell, n = np.unique(rows[known] * len(keys) + term[known], return_counts=True)
        cells.append(cell)
        counts.append(n)
    # A long text has parts in several blocks.
    cell, where = np.unique(np.concatenate(cells), return_inverse=True)
    n = np.bincount(where, np.concatenate(counts), len(cell)).astype(np.int64)
    return lengths, cell // len(keys), cell % len(keys), n


def best_of(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best documents of each query, each document once."""
    order = np.lexsort((-score, doc, query))
    again = (np.diff(query[order], prepend=-1) == 0) & (np.diff(doc[order], prepend=0) == 0)
    order = order[~again]
    order = order[np.lexsort((doc[order], -score[order], query[order]))]
    first = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff([*first, len(order)]))
    return order[rank < k]


def search_block(docs: DataFrame, queries: list[tuple], id_type, k: int) -> DataFrame:
    """The best documents of ``queries``, pairs of an id and its terms, found in each partition."""
    context = docs.sparkSession.sparkContext
    terms = sorted({t for _, own in queries for t in own})
    keys = term_keys(terms)
    order = np.argsort(keys)
    place = {terms[t]: n for n, t in enumerate(order)}
    keys = context.broadcast(keys[order])
    plan = shared_sums([[place[t] for t in own] for _, own in queries], len(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = np.zeros(len(keys.value), np.int64), 0, 0
        for batch in batches:
            lengths, _, term, _ = term_counts(batch.column("text"), keys.value)
            holding += np.bincount(term, minlength=len(holding))
            filled, total = filled + np.count_nonzero(lengths), total + int(lengths.sum())
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([*found, -1, -2], pa.int32()), pa.array([*holding[found], filled, total], pa.int64())], ["term", "n"])

    # At most one row for each term of this block of queries, and two totals.
    counted = dict(docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    filled, total = counted.get(-1, 0), counted.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * filled + 2) / (2 * counted.get(t, 0) + 1))) for t in range(len(terms))]
    shared = context.broadcast((plan, np.array(weights, np.int64), [i for i, _ in queries]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights, ids = shared.value
        at_once = max(1, MOST_SUMS // plan.size)
        worst = np.ones(len(ids), np.int64)  # a score has to reach this to matter
        query = doc = score = np.zeros(0, np.int64)
        for batch in batches:
            names = batch.column("doc_id").to_numpy(zero_copy_only=False)
            lengths, row, term, n = term_counts(batch.column("text"), keys.value)
            norm = np.array([100 - 90 + 90 * x * filled // total for x in lengths.tolist()] if total else lengths, np.int64)
            part = weights[term] * ((1_000_000_000 * n) // (1000 * n + 8 * norm[row]))
            for first in range(0, len(names), at_once):
                a, b = np.searchsorted(row, [first, first + at_once])
                sums = np.zeros((plan.size, min(at_once, len(names) - first)), np.int64)
                sums[term[a:b], row[a:b] - first] = part[a:b]
                found = plan.evaluate(sums)
                q, d = np.nonzero(found >= worst[:, None])
                query, doc, score = np.append(query, q), np.append(doc, names[first + d]), np.append(score, found[q, d])
                kept = best_of(query, doc, score, k)
                query, doc, score = query[kept], doc[kept], score[kept]
                full = np.flatnonzero(np.bincount(query, minlength=len(ids)) == k)
                worst[full] = score[np.searchsorted(query, full, "right") - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[q] for q in query.tolist()], to_arrow_type(id_type)), pa.array(doc, pa.int64()), pa.array(score, pa.int64())],
            ["item_id", "doc_id", "score"],
        )

    return docs.where("doc_id IS NOT NULL").mapInArrow(search, f"item_id {id_type.simpleString()}, doc_id long, score long")


def lexical_search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id",
    query_text: str = "text", most_terms: int = 1 << 17,
) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` best documents of every query.

    Each term counts once in a query. It adds more to a document's score the rarer it is among documents, the
    more often it occurs there and the shorter the document is. Documents with score 0 are not
    listed; equal scores go by ascending ``doc_id``. A NULL or empty text has no terms. A query without
    terms has no result. Rows that repeat a query's id are one query with the terms of all. Rows that repeat a
    document's id all count in the statistics, and the best of them is listed once; rows with a NULL id
    count in the statistics only. Terms are told apart by a 64-bit hash.

    All documents are read twice for each block of queries that have about ``most_terms`` terms together.
    """
    work_dir(docs.sparkSession)
    words = F.array_remove(F.split(F.translate(F.col(query_text), UPPER, LOWER), BETWEEN_TERMS), "")
    asked = (
        queries.select(F.col(query_id).alias("item_id"), F.explode(F.array_distinct(words)).alias("term"))
        .groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    ).checkpoint()
    blocks = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / most_terms)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    id_type = asked.schema["item_id"].dataType
    found = docs.sparkSession.createDataFrame([], f"item_id {id_type.simpleString()}, doc_id long, score long")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if own:
            found = found.union(search_block(rows, [tuple(r) for r in own], id_type, k))
    in_order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents nearest in words to each benchmark item: where a benchmark may have leaked into the corpus."""
    return lexical_search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
