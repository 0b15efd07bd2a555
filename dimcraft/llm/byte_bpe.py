"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are split the way the pattern ``SPLIT`` splits them, without a regular expression. Each
character has a class (letter, number, white space, other), and from the classes of its
neighbours follows its transition function: go on to a new slice, or stay in the open one.
Composing such functions is associative, so a prefix sum over a block gives every character
the number of its slice. Slices are looked up in a cache; only slices not seen before are
merged, all of a block at once.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimcraft.llm.tables import read_table
from dimcraft.llm.text_arrays import PAD, Block, by_character, span_keys, text_blocks

#: What the slices equal, for reference and tests.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, NUMBER, SPACE = range(4)
#: White space: code points of the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
NO_RANK = np.int32(2**31 - 1)


@functools.cache
def codepoint_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    classes[WHITE_SPACE] = SPACE
    return classes


def byte_classes(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, the class of the character that it belongs to."""
    return by_character(data, codepoint_classes())


def slice_starts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Where each slice starts, and the number of slices before each part and at the end."""
    n, data = block.size, block.data
    classes = byte_classes(data)
    first = np.zeros(n + PAD, bool)
    first[block.bounds] = True
    space = classes == SPACE
    opens = np.empty(n + PAD, bool)
    opens[0] = True
    np.not_equal(classes[1:], classes[:-1], out=opens[1:])
    opens[1:] &= space[1:] | (data[:-1] != 32)  # a word takes the space before it
    opens |= first
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:])  # a white-space run leaves its last character to what follows
    wide = data[last] >= 0x80
    while wide.any():  # to that character's first byte
        last = last - (wide & (data[last] < 0xC0))
        wide = (data[last] >= 0x80) & (data[last] < 0xC0)
    opens[last] = True

    quote = np.flatnonzero((data[:n] == 39) & opens[:n])
    quote = quote[(classes[quote + 1] == LETTER) & ~first[quote + 1]]
    if len(quote):
        a, b = data[quote + 1], np.where(first[quote + 2], 0, data[quote + 2])
        short = np.isin(a, np.frombuffer(b"stmd", np.uint8))
        long = ((b == ord("e")) & ((a == ord("r")) | (a == ord("v")))) | ((a == ord("l")) & (b == ord("l")))
        opens[quote[short | long] + 1] = False
        opens[quote[short] + 2] = True
        opens[quote[long] + 3] = True
    opens = opens[:n]
    number = np.concatenate([[0], np.cumsum(opens, dtype=np.int32)])  # slices begun before each byte
    return np.flatnonzero(opens), number[block.bounds]


class ByteBpe:
    """Encodes by merge ranks; a token's id is its rank.

    ``cache_bits`` sets the size of the cache of slices, ``most_cached`` the number of ids that
    it may hold before it starts afresh, so memory stays bounded on any input.
    """

    def __init__(self, ranks: dict[bytes, int], cache_bits: int = 20, most_cached: int = 1 << 23):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            (left << 32) | right: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if (left := ranks.get(token[:k])) is not None and (right := ranks.get(token[k:])) is not None
        }
        self._fill_pairs(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))
        lengths = np.array([len(t) for t in self.tokens], np.int64)
        joined = np.frombuffer(b"".join(self.tokens) + bytes(PAD), np.uint8)
        keys = span_keys(joined, np.cumsum(lengths) - lengths, lengths)
        self.token_order = np.argsort(keys)
        self.token_keys = keys[self.token_order]
        self.most_cached = most_cached
        self.shift = np.uint64(64 - cache_bits)
        self.keys = np.zeros(1 << cache_bits, np.uint64)
        self.at = np.zeros(1 << cache_bits, np.int32)
        self.count = np.zeros(1 << cache_bits, np.int32)
        self.ids = np.empty(1 << 16, np.int32)
        self.used = 0

    @classmethod
    def from_ranks_file(cls, text: bytes, **options) -> ByteBpe:
        """From the content of a rank file: a line for each token, with its bytes in base64 and its rank."""
        lines = (line.split() for line in text.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines}, **options)

    def _fill_pairs(self, pairs: np.ndarray, ranks: np.ndarray) -> None:
        """A hash table with linear probing."""
        self.pair_bits = np.uint64(64 - max(4, int(len(pairs) * 4).bit_length()))
        size = 1 << (64 - int(self.pair_bits))
        self.pair_keys, self.pair_ranks = np.full(size, 2**64 - 1, np.uint64), np.full(size, NO_RANK, np.int32)
        slot = self._pair_slot(pairs)
        while len(pairs):
            free = self.pair_keys[slot] == 2**64 - 1
            taken, who = np.unique(np.where(free, slot, size), return_index=True)
            who = who[taken < size]
            self.pair_keys[slot[who]], self.pair_ranks[slot[who]] = pairs[who], ranks[who]
            rest = np.ones(len(pairs), bool)
            rest[who] = False
            pairs, ranks, slot = pairs[rest], ranks[rest], (slot[rest] + 1) & (size - 1)

    def _pair_slot(self, pairs: np.ndarray) -> np.ndarray:
        mixed = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> self.pair_bits).astype(np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two neighbours' merge, ``NO_RANK`` where there is none."""
        pairs = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slot = self._pair_slot(pairs)
        found = self.pair_keys[slot]
        out = self.pair_ranks[slot]
        open_ = np.flatnonzero((found != pairs) & (found != 2**64 - 1))
        out[found != pairs] = NO_RANK
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.pair_keys) - 1)
            found = self.pair_keys[slot[open_]]
            hit = found == pairs[open_]
            out[open_[hit]] = self.pair_ranks[slot[open_[hit]]]
            open_ = open_[~hit & (found != 2**64 - 1)]
        return out

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all given slices, one after the other, and the number of ids of each.

        In each round every slice merges the leftmost of its pairs of lowest rank.
        """
        place = np.minimum(np.searchsorted(self.token_keys, keys), len(self.token_keys) - 1)
        whole = self.token_keys[place] == keys
        done = [(np.flatnonzero(whole), np.ones(int(whole.sum()), np.int64), self.token_order[place[whole]].astype(np.int32))]
        for k in np.flatnonzero(~whole & (lengths > 200)):
            ids = self._merge_long(data[starts[k] : starts[k] + lengths[k]])
            done.append((np.array([k]), np.array([len(ids)]), ids))
        who = np.flatnonzero(~whole & (lengths <= 200))
        size = lengths[who]
        head = np.cumsum(size) - size
        ids = self.byte_ids[data[np.repeat(starts[who] - head, size) + np.arange(int(size.sum()))]]
        rank = np.full(len(ids), NO_RANK, np.int32)  # of each id with the next one
        rank[:-1] = self.pair_rank(ids[:-1], ids[1:])
        rank[head + size - 1] = NO_RANK
        while len(who):
            least = np.minimum.reduceat(rank, head)
            over = least == NO_RANK
            if over.any():
                out = np.repeat(over, size)
                done.append((who[over], size[over], ids[out]))
                who, size, least, ids, rank = who[~over], size[~over], least[~over], ids[~out], rank[~out]
                head = np.cumsum(size) - size
                if not len(who):
                    break
            at = np.flatnonzero(rank == np.repeat(least, size))
            owner = np.searchsorted(head, at, "right")
            at = at[np.concatenate([[True], owner[1:] != owner[:-1]])]
            ids[at] = least
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            tail = at + 1 == head + size - 1
            ids, rank, size = ids[keep], rank[keep], size - 1
            head = np.cumsum(size) - size
            at = at - np.arange(len(at))  # one id has gone from each slice before
            rank[at] = NO_RANK
            inner = at[~tail]
            rank[inner] = self.pair_rank(ids[inner], ids[inner + 1])
            before = at[at > head] - 1
            rank[before] = self.pair_rank(ids[before], ids[before + 1])
        order = np.concatenate([d[0] for d in done])
        count = np.empty(len(lengths), np.int64)
        count[order] = np.concatenate([d[1] for d in done])
        flat = np.concatenate([d[2] for d in done])
        source = np.empty(len(lengths), np.int64)  # where each slice's ids lie in flat
        source[order] = np.cumsum(count[order]) - count[order]
        return flat[spread(source, count)], count

    def _merge_long(self, data: np.ndarray) -> np.ndarray:
        """The same for one long slice, with a heap of its pairs."""
        parts = [bytes([b]) for b in data.tolist()]
        after, before = [*range(1, len(parts)), -1], [-1, *range(len(parts) - 1)]
        heap = [(r, k) for k in range(len(parts) - 1) if (r := self.ranks.get(parts[k] + parts[k + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k = heapq.heappop(heap)
            nxt = after[k]
            if parts[k] is None or nxt < 0 or self.ranks.get(parts[k] + parts[nxt]) != rank:
                continue
            parts[k], parts[nxt], after[k] = parts[k] + parts[nxt], None, after[nxt]
            if after[nxt] >= 0:
                before[after[nxt]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] >= 0 and (r := self.ranks.get(parts[left] + parts[after[left]])) is not None:
                    heapq.heappush(heap, (r, left))
        return np.array([self.ranks[p] for p in parts if p is not None], np.int32)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's parts, one after the other, and where each part's ids start and the last end."""
        starts, first_slice = slice_starts(block)
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(block.bounds), np.int64)
        lengths = np.diff(starts, append=block.size)
        keys = span_keys(block.data, starts, lengths)
        slot = (keys >> self.shift).astype(np.int64)
        at, count = self.at[slot], self.count[slot]
        new = np.flatnonzero(self.keys[slot] != keys)
        if len(new):
            unseen, example, which = np.unique(keys[new], return_index=True, return_inverse=True)
            example = new[example]
            ids, size = self.merge(block.data, starts[example], lengths[example], unseen)
            place = self._store(ids) + np.cumsum(size) - size
            slot = slot[example]
            self.keys[slot], self.at[slot], self.count[slot] = unseen, place, size
            at[new], count[new] = place[which], size[which]
        ends = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        ids = self.ids[spread(at, count)]
        if self.used > self.most_cached:
            self.keys[:], self.used = 0, 0
        return ids, ends[first_slice]

    def _store(self, ids: np.ndarray) -> int:
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids[:start], np.empty(max(self.used, len(self.ids)), np.int32)])
        self.ids[start : self.used] = ids
        return start

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all ranges, one after the other."""
    ends = np.cumsum(counts, dtype=np.int64)
    return np.repeat(starts - (ends - counts), counts) + np.arange(int(ends[-1]) if len(ends) else 0)


@functools.lru_cache(maxsize=2)
def worker_encoder(ranks: bytes) -> ByteBpe:
    """One encoder for all tasks of a Python worker, so that its cache lives on."""
    return ByteBpe.from_ranks_file(ranks)


def ranks_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a rank file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded_texts(column: pa.Array, encoder: ByteBpe) -> Iterator[tuple[int, np.ndarray]]:
    """(row, ids) of every text in order; a text longer than a block comes in several parts."""
    for block in text_blocks(column):
        ids, ends = encoder.encode(block)
        for k, row in enumerate(block.rows.tolist()):
            yield row, ids[ends[k] : ends[k + 1]]


def round_trip(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return the number of ids and both digests.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes). NULL
    and empty texts have no ids. Strings of special tokens are ordinary text. Other columns are
    not read. ``ranks`` is a vocabulary file's content, which goes to the tasks with the code.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one to two MB, whatever the corpus

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            n = batch.num_rows
            counts, digests, decoded = [0] * n, [hashlib.sha256() for _ in range(n)], [hashlib.sha256() for _ in range(n)]
            for row, ids in encoded_texts(batch.column("text"), encoder):
                counts[row] += len(ids)
                digests[row].update(ids.astype("<u4", copy=False).data)
                decoded[row].update(encoder.decode(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), *(pa.array([h.hexdigest() for h in x], pa.string()) for x in (digests, decoded))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.selectExpr(f"`{id_col}` AS doc_id", f"`{text_col}` AS text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens and digests of every document, with the vocabulary in the environment's TOKENIZER_DIR."""
    return round_trip(read_table(spark, source_dir, "documents"), ranks_file())
