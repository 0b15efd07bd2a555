"""Best-fit packing of tokenised documents into training sequences under several capacities.

A piece of a document takes tokens, one place in the sequence's list of documents, and
attention cost (the square of its length). Long pieces are placed first; each goes to the open
sequence that fits under every capacity and that the chosen rule prefers.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.llm.byte_bpe import ByteBpe, encoded_texts, ranks_file, worker_encoder
from dimcraft.llm.tables import read_table
from dimcraft.sources.tables import work_dir


#: What the tokenizer file reads as one token wherever it stands in a text, and the token's id.
END_MARK, END_MARK_ID = "<|endoftext|>", 50256


def marked_texts(column: pa.Array, encoder: ByteBpe) -> Iterator[tuple[int, np.ndarray]]:
    """(row, ids) of every text in order, in one or more parts; the end mark is one token, and splits the text around it."""
    parts = pc.split_pattern(column.fill_null(""), END_MARK)
    rows = pc.list_parent_indices(parts).to_numpy()
    at = -1
    for part, ids in encoded_texts(parts.flatten(), encoder):
        if part > max(at, 0) and rows[part] == rows[part - 1]:
            yield int(rows[part]), np.array([END_MARK_ID])
        at = part
        yield int(rows[part]), ids


def token_pieces(docs: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 0) -> DataFrame:
    """The documents' token ids, each list ended by ``end_id``, cut into pieces of at most ``length``.

    Only a list longer than ``length`` is cut; all its pieces but the first are then full. One row
    per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. A NULL text is empty
    and has one piece with the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one to two MB, whatever the corpus

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            out: list[tuple[int, int, int, int, int]] = []
            parts: list[np.ndarray] = []
            at = 0

            def close(row: int) -> None:
                ids = np.concatenate([*parts, [end_id]]).astype("<u4")
                start = 0
                stop = len(ids) if len(ids) <= length else len(ids) % length or length
                piece = 0
                while start < len(ids):
                    out.append((row, piece, start, stop - start, zlib.crc32(ids[start:stop].data)))
                    start, stop, piece = stop, stop + length, piece + 1

            for row, ids in marked_texts(batch.column("text"), encoder):
                if row != at:
                    close(at)
                    at, parts = row, []
                parts.append(ids)
            if batch.num_rows:
                close(at)
            columns = np.array(out, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float], rule: str) -> np.ndarray:
    """The sequence number of each piece.

    ``capacity`` is in tokens, documents and attention cost. Rule ``norm`` takes the fitting
    sequence with the least weighted norm of what is left, ``dot`` the one with the greatest
    weighted dot product of what is left and what the piece takes. Pieces of one length are placed
    together: under ``norm`` the preferred sequence stays preferred while it has room, so it takes
    as many as fit; under ``dot`` each takes one before any takes a second.
    """
    total = np.array(capacity, float)
    scale = np.array(weights, float) / total
    order = np.argsort(-lengths, kind="stable")
    sizes, first = np.unique(-lengths[order], return_index=True)
    ends = [*first[1:].tolist(), len(order)]
    placed = np.empty(len(lengths), np.int64)
    left, names, made = np.empty((0, 3)), np.empty(0, np.int64), 0
    least = lengths.min() if len(lengths) else 0
    for size, start, end in zip((-sizes).tolist(), first.tolist(), ends):
        takes = np.array([size, 1, size * size], float)
        if (takes > total).any():
            raise ValueError(f"a piece of {size} tokens exceeds the capacity of an empty sequence")
        while start < end:
            fits = np.flatnonzero((left >= takes).all(axis=1))
            if not len(fits):
                each = int((total // takes).min()) if rule == "norm" else 1
                new = math.ceil((end - start) / each)
                left = np.concatenate([left, np.tile(total, (new, 1))])
                names = np.concatenate([names, made + np.arange(new)])
                made += new
                continue
            room = left[fits] * scale
            if rule == "norm":
                fits = fits[np.argsort((room**2).sum(axis=1), kind="stable")]
                count = (left[fits] // takes).min(axis=1).astype(np.int64)
            else:
                fits = fits[np.argsort(-(room @ (takes * scale)), kind="stable")]
                count = np.ones(len(fits), np.int64)
            taken = np.minimum(np.cumsum(count), end - start)
            count = np.diff(taken, prepend=0)
            placed[order[start : start + taken[-1]]] = np.repeat(names[fits], count)
            left[fits] -= count[:, None] * takes
            start += int(taken[-1])
        usable = (left >= [least, 1, least * least]).all(axis=1)
        left, names = left[usable], names[usable]
    return placed


def pack(
    pieces: DataFrame, length: int = 2048, documents: int | None = None, attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "norm", shard_pieces: int = 250_000,
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's gapless place in its sequence.

    By default ``documents`` and ``attention`` allow what ``length`` tokens can hold at most, so only
    the tokens bind. Full pieces are sequences of their own. The others are dealt over shards of about
    ``shard_pieces``, each packed alone: beside the corpus, a shard's last open sequences are nothing.
    """
    work_dir(pieces.sparkSession)
    capacity = (length, documents or length, attention or length * length)
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    full = F.col("length") == length
    shards = max(1, math.ceil(pieces.where(~full).count() / shard_pieces))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = rows["length"].to_numpy()
        names = best_fit(size, capacity, weights, rule)
        order = np.argsort(names, kind="stable")
        ends = np.cumsum(size[order])
        begin = np.flatnonzero(np.diff(names[order], prepend=-1))
        base = np.repeat((ends - size[order])[begin], np.diff(begin, append=len(order)))
        offset = np.empty(len(rows), np.int64)
        offset[order] = ends - size[order] - base
        return rows.drop(columns="_shard").assign(sequence_id=names * shards + key[0], offset=offset)

    columns = [c for c in pieces.columns if c != "_row"]
    out = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes if c != "_row") + ", sequence_id long, offset long"
    packed = (
        pieces.where(~full).withColumn("_shard", F.pmod(F.xxhash64("_row"), F.lit(shards))).drop("_row")
        .groupBy("_shard").applyInPandas(place, out)
    )
    alone = pieces.where(full).select(*columns, (-F.col("_row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    What is left of tokens, documents and attention cost weighs alike in the choice of a sequence.
    """
    return pack(token_pieces(read_table(spark, source_dir, "documents"), ranks_file()), weights=(1.0, 1.0, 1.0))
