"""Texts of an Arrow batch as numpy byte arrays, in blocks of bounded size.

Vectorised operators work on whole blocks of UTF-8 bytes instead of one text at a time. A
text longer than a block is cut where a white-space run follows a word, so its parts can be
processed one after the other; no part of a text is left out.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Zero bytes behind a block, so that eight bytes can be read from any position.
PAD = 16

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True

#: Kinds of characters: between words, letter or digit, mark on the letter before, and letter of a script without spaces.
BETWEEN, LETTER, MARK, UNSPACED = range(4)

#: Scripts without spaces between words: Thai and Lao, Burmese, Khmer, Tai, Japanese and Chinese.
UNSPACED_RANGES = [
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007), (0x3040, 0x30FF),
    (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF),
]


@functools.cache
def word_characters() -> np.ndarray:
    """The kind of every code point."""
    kinds = {"L": LETTER, "N": LETTER, "M": MARK}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], BETWEEN) for c in range(0x110000)), np.uint8, 0x110000)
    for first, last in UNSPACED_RANGES:
        own = table[first : last + 1]
        own[own == LETTER] = UNSPACED
    return table


def by_character(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, what ``table`` has for the code point that it belongs to."""
    values = table[:256][data]
    wide = np.flatnonzero(data >= 0xC0)
    wide = wide[wide < len(data) - 3]
    if len(wide):
        lead = data[wide].astype(np.int32)
        b1, b2, b3 = (data[wide + k].astype(np.int32) & 0x3F for k in (1, 2, 3))
        three, four = lead >= 0xE0, lead >= 0xF0
        code = ((lead & 0x1F) << 6) | b1
        code[three] = (((lead & 0x0F) << 12) | (b1 << 6) | b2)[three]
        code[four] = (((lead & 0x07) << 18) | (b1 << 12) | (b2 << 6) | b3)[four]
        value = table[np.minimum(code, 0x10FFFF)]
        values[wide] = values[wide + 1] = value
        values[wide[three] + 2] = value[three]
        values[wide[four] + 3] = value[four]
    return values


@dataclass
class Block:
    """``data``: the bytes of parts of texts, one after the other, then ``PAD`` zeros.

    Part ``i`` belongs to row ``rows[i]`` of the batch and lies at ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    @property
    def size(self) -> int:
        return int(self.bounds[-1])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row's text; NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)[column.offset:]
    buffer = column.buffers()[2]
    return (np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)), offsets


def _cut(data: np.ndarray, start: int, most: int) -> int:
    """The last place before ``start + most`` where a space follows an ASCII letter or digit, or else the first behind."""
    end = start + most
    while end < len(data):
        near = data[max(start, end - 65536) : end]
        found = np.flatnonzero((near[1:] == 32) & _WORD[near[:-1]])
        if len(found):
            return end - len(near) + int(found[-1]) + 1
        end += 65536
    return len(data)


def text_blocks(column: pa.Array, most_bytes: int = 1 << 21) -> Iterator[Block]:
    """The column's texts in blocks of about ``most_bytes``; every row has at least one, maybe empty, part."""
    data, offsets = column_bytes(column)
    bounds, rows = [int(offsets[0])], []

    def block() -> Block:
        out = np.zeros(bounds[-1] - bounds[0] + PAD, np.uint8)
        out[:-PAD] = data[bounds[0] : bounds[-1]]
        return Block(out, np.array(bounds, np.int64) - bounds[0], np.array(rows, np.int64))

    for row in range(len(column)):
        at, end = int(offsets[row]), int(offsets[row + 1])
        while True:
            if rows and end - bounds[0] > most_bytes:
                yield block()
                bounds, rows = [at], []
            stop = end if end - at <= most_bytes else at + _cut(data[at:end], 0, most_bytes)
            bounds.append(stop)
            rows.append(row)
            if stop == end:
                break
            at = stop
    if rows:
        yield block()


def word_spans(block: Block, single: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: letters, digits and their marks in a row within one text.

    With ``single``, each letter of a script without spaces is a word, together with its marks.
    """
    kinds = by_character(block.data, word_characters())[: block.size]
    inside = np.concatenate([[False], kinds != BETWEEN, [False]])
    apart = ~(inside[1:] & inside[:-1])  # whether no word goes on from the byte before
    apart[block.bounds] = True
    if single and (kinds == UNSPACED).any():
        first = (block.data[: block.size] & 0xC0) != 0x80  # bytes that begin a character
        after = np.concatenate([[False], kinds[:-1] == UNSPACED])
        apart[:-1] |= first & ((kinds == UNSPACED) | (after & (kinds == LETTER)))
    return np.flatnonzero(inside[1:] & apart), np.flatnonzero(inside[:-1] & apart)


def span_keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, never 0. ``data`` ends in at least eight spare bytes."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    keys = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    which, at, left = slice(None), starts, lengths
    while len(at):
        w = words[at] & _MASKS[np.minimum(left, 8)]
        k = (keys[which] ^ w) * np.uint64(0xD6E8FEB86659FD93)
        k ^= k >> np.uint64(32)
        k *= np.uint64(0xD6E8FEB86659FD93)
        keys[which] = k ^ (k >> np.uint64(29))
        more = np.flatnonzero(left > 8)
        which, at, left = (more if isinstance(which, slice) else which[more]), at[more] + 8, left[more] - 8
    return np.maximum(keys, np.uint64(1))


_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
