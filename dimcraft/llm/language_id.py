"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts of up to two bytes holds how often each byte
followed. A byte that a context has not seen costs an escape to the next shorter context.
Once the counts are frozen, the exact code length of every byte in every context is one
entry of a table, and a text's language is the one that codes the whole text shortest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.llm.tables import in_fold, read_table
from dimcraft.llm.text_arrays import text_blocks

#: ASCII letters in lower case; all other ASCII bytes are one break between words.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[:128] = 32
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)

UNKNOWN = "und"


@dataclass
class PpmModel:
    """``symbols``: byte to symbol. ``bits``: for each context of two symbols and next symbol, the bits in each language."""

    languages: list[str]
    symbols: np.ndarray
    size: int
    bits: np.ndarray


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol after each two, from counts of (symbol, symbol, next symbol).

    A context with ``n`` occurrences of ``d`` different symbols gives a seen symbol
    ``count / (n + d)`` and the escape ``d / (n + d)``; the escape is shared by the symbols
    not seen there, in proportion to the next shorter context. Below the empty context all
    symbols are alike.
    """
    size = counts.shape[0]
    p = np.full(size, 1 / size)
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        n, d = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        lower = np.broadcast_to(p, seen.shape)
        unseen = np.where(seen > 0, 0, lower)
        rest = np.maximum(unseen.sum(-1, keepdims=True), 1e-300)
        escape = np.where(d == size, 0, d / np.maximum(n + d, 1))
        p = np.where(n == 0, lower, np.where(seen > 0, seen / np.maximum(n + np.where(d == size, 0, d), 1), escape * unseen / rest))
    return -np.log2(np.maximum(p, 1e-12))


def fit_ppm(labelled: DataFrame, most_rows: int = 20_000, most_symbols: int = 64) -> PpmModel:
    """Learn from ``text`` and ``lang`` of at most about ``most_rows`` rows of each language, chosen by a hash of ``doc_id``.

    A language with fewer rows is learned from all of them, however large the others are.
    The ``most_symbols - 1`` most frequent bytes get symbols of their own. Rows with a NULL
    text or language don't count. Without any row the model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    shares = labelled.groupBy("lang").agg(F.least(F.lit(1.0), most_rows / F.count("*")).alias("share"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("share") * (1 << 40)
    sample = labelled.join(F.broadcast(shares), "lang").where(chosen).select("text", "lang")  # one share for each language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                for block in text_blocks(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                    b = FOLD[block.data[: block.size]].astype(np.int32)
                    grams, n = np.unique((b[:-2] << 16) | (b[1:-1] << 8) | b[2:], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int32)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"]
                    )

    # At most one row for each language and three bytes that occur in it.
    found = sample.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    gram, n = found["gram"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    frequent = np.argsort(-np.bincount(gram & 255, n, 256), kind="stable")[: most_symbols - 1]
    symbols = np.full(256, most_symbols - 1, np.int32)
    symbols[frequent] = np.arange(len(frequent))
    symbols = symbols[FOLD]
    cell = (symbols[gram >> 16] * most_symbols + symbols[(gram >> 8) & 255]) * most_symbols + symbols[gram & 255]
    languages = sorted(found["lang"].unique())
    shape = (most_symbols,) * 3
    tables = [
        code_lengths(np.bincount(cell[own], n[own], most_symbols**3).reshape(shape)).ravel()
        for own in ((found["lang"] == lang).to_numpy() for lang in languages)
    ]
    bits = np.stack(tables, axis=1).astype(np.float32) if tables else np.zeros((most_symbols**3, 0), np.float32)
    return PpmModel(languages, symbols, most_symbols, bits)


def identify_language(docs: DataFrame, model: PpmModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` and ``bits``.

    ``score`` is the language's share of the likelihood of all languages, ``bits`` its code length
    per byte. A text that is NULL or has no letter is ``und`` with score 0, as is every text if the
    model knows no language. Equal code lengths go to the language first in the alphabet. Whole
    texts are read, and no column but the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of symbols cubed times languages

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            n = batch.num_rows
            total, size = np.zeros((n, len(m.languages))), np.zeros(n)
            for block in text_blocks(batch.column("text")):
                s = m.symbols[block.data[: block.size]]
                if len(s) > 2 and m.languages:
                    cells = (s[:-2] * m.size + s[1:-1]) * m.size + s[2:]
                    for row, a, b in zip(block.rows.tolist(), block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
                        if b - a > 2:  # a text is coded from its third byte on
                            total[row] += m.bits[cells[a : b - 2]].sum(axis=0, dtype=np.float64)
                            size[row] += b - a - 2
            known = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool) & bool(m.languages)
            best = total.argmin(axis=1) if m.languages else np.zeros(n, int)
            gap = total - total.min(axis=1, keepdims=True) if m.languages else np.zeros((n, 1))
            share = 1 / np.exp2(-np.minimum(gap, 1000)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([m.languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                    pa.array(np.where(known, share, 0.0)),
                    pa.array((total.min(axis=1) if m.languages else np.zeros(n)) / np.maximum(size, 1)),
                ],
                ["doc_id", "lang_pred", "score", "bits"],
            )

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, lang_pred string, score double, bits double")



def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold(F.col("doc_id"))
    found = identify_language(docs, fit_ppm(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits")
