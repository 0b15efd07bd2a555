"""License scans with ordered signature rules.

A text becomes lower-case words parted by one space, so that line breaks, punctuation and comment
marks don't matter. A rule's regular expression runs only where all of its keywords occur. Where
one detection lies within another, the one whose rule comes first stays; if both are of the same rule, the longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.llm.license_rules import MOST_WORDS, Rule, standing_rules
from dimcraft.llm.tables import read_table

#: Phrases whose every place is reported, whatever the rules find, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: How surely a phrase states the license, as for rules.
PHRASE_SURE = 0.9

#: Words consist of digits, ASCII letters in lower case and all bytes of other characters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Start and end (exclusive) in words, and the number of the rule.
Place = tuple[int, int, int]


def word_parts(text: bytes, most_bytes: int = 1 << 21) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text in parts, with how many of them are new: the last ``MOST_WORDS`` of a part begin the next one again."""
    start, before = 0, []
    while True:
        end = start + most_bytes
        while end < len(text) and WORD_BYTES[text[end]] != 32:
            end += 1
        words = before + text[start:end].translate(WORD_BYTES).split()
        if end >= len(text):
            yield words, len(words)
            return
        new = max(0, len(words) - MOST_WORDS)
        yield words, new
        start, before = end, words[new:]


def places(line: bytes, found: Iterator, first: int) -> Iterator[tuple[int, int, object]]:
    """Start and end in words of matches in ``line``, which has a space before and after each word."""
    at, word = 0, first
    for match in found:
        word += line.count(b" ", at, match.start())
        at = match.start()
        yield word, word + match[0].count(b" "), match


def settle(found: list[Place]) -> list[Place]:
    """Detections that no other one of an earlier rule, or longer one of the same rule, contains or is contained in."""
    kept: dict[int, list[Place]] = {}
    for start, end, number in sorted(found, key=lambda p: (p[2], p[0] - p[1], p[0])):
        near = [p for k in (-1, 0, 1) for p in kept.get(start // MOST_WORDS + k, [])]
        if not any((a <= start and end <= b) or (start <= a and b <= end) for a, b, _ in near):
            kept.setdefault(start // MOST_WORDS, []).append((start, end, number))
    return sorted(p for own in kept.values() for p in own)


def versioned(label: str, version: bytes | None) -> str:
    """``gpl`` and ``3 0`` make ``gpl-3``; a label that has a number keeps it."""
    if not version or label[-1].isdigit() or label in ("mit", "unknown"):
        return label
    return f"{label}-{version.decode().replace(' ', '.').removesuffix('.0')}"


def scan_text(text: bytes, phrases: dict[bytes, str], gates: dict[bytes, list[tuple[int, Rule]]]) -> tuple[int, list[tuple], list[tuple]]:
    """Number of words, places of phrases as (start, label), and places that rules detect as (start, end, label, sure)."""
    n, marked, stated, labels = 0, [], [], {}
    for words, new in word_parts(text):
        line = b" " + b" ".join(words) + b" "
        for phrase, label in phrases.items():
            if phrase in line:
                at = line.find(phrase)
                word = n + line.count(b" ", 0, at)
                while at >= 0 and word < n + new:
                    marked.append((word, label))
                    again = line.find(phrase, at + 1)
                    word += line.count(b" ", at, max(at, again))
                    at = again
        present = set(words)
        for gate in gates.keys() & present:
            for number, own in gates[gate]:
                if all(k.encode() in present for k in own.keywords):
                    for start, end, match in places(line, own.pattern.finditer(line), n):
                        if start < n + new:
                            version = match.groupdict().get("version")
                            labels[start, end, number] = versioned(own.label, version), own.sure
        n += new
    stated = [(start, end, *labels[start, end, number]) for start, end, number in settle(list(labels))]
    return n, sorted(marked), stated


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] | None = None, rules: list[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``marked`` and ``stated``.

    ``marked`` lists every place of a phrase of ``phrases`` (default: ``PHRASES``) by its first word, counted
    from 0. ``stated`` lists what the ``rules`` (default: the standing ones) detect, with first word, end, label and how sure it
    is. A NULL text is empty and has neither. Rows are judged one by one, so repeated and NULL ids stay as they are.
    """
    phrases = {f" {p} ".encode(): label for p, label in (PHRASES if phrases is None else phrases).items()}
    gates: dict[bytes, list[tuple[int, Rule]]] = {}
    for number, own in enumerate(standing_rules() if rules is None else rules):
        gates.setdefault(own.keywords[0].encode(), []).append((number, own))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(text or b"", phrases, gates) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([[dict(zip(("start", "label"), m)) for m in marked] for _, marked, _ in found], pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
                    pa.array(
                        [[dict(zip(("start", "end", "label", "sure"), s)) for s in stated] for _, _, stated in found],
                        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("sure", pa.float64())])),
                    ),
                ],
                ["doc_id", "n_words", "marked", "stated"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        scan, f"doc_id {kind}, n_words long, marked array<struct<start:long,label:string>>, stated array<struct<start:long,end:long,label:string,sure:double>>"
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses stated in every document, and how sure the surest statement is."""
    found = scan_licenses(read_table(spark, source_dir, "documents"))
    base = F.array_distinct("marked.label")
    sure = F.greatest(F.array_max("stated.sure"), F.when(F.size("marked") > 0, PHRASE_SURE), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("marked").cast("long").alias("n_base"), F.array_min("marked.start").alias("first_word"),
        F.array_max("marked.start").alias("last_word"), F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "stated.label")), ",").alias("labels"), sure.alias("score"),
    )
