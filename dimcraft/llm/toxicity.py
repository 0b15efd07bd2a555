"""Toxicity scores from a lexicon that is matched with spelling mistakes.

Labelled documents give the lexicon: words, and beginnings of words, that only toxic ones
use. The lexicon's trie is intersected with a Levenshtein automaton once, which yields one
table of states; all words of a block run through it side by side. What is found counts
less where quotation marks in the words around it show that somebody else is quoted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.llm.tables import in_fold, read_table
from dimcraft.llm.text_arrays import text_blocks, word_spans
from dimcraft.sources.tables import work_dir

#: Quotation marks whose UTF-8 bytes are looked for: the ASCII double quote, and the last bytes of « » and of the curly and low double quotes.
QUOTES = [b'"', "«".encode(), "»".encode(), "“".encode(), "”".encode(), "„".encode()]


def sample_share(own: int, total: int, most_rows: int, least_rows: int) -> int:
    """How many of 2 ** 60 hash values to take from a label with ``own`` of ``total`` rows."""
    return int(min(1.0, max(most_rows / max(total, 1), least_rows / max(own, 1))) * (1 << 60))


def sample_labels(labels: DataFrame, most_rows: int = 20_000, least_rows: int = 2_000) -> DataFrame:
    """``doc_id`` and ``toxic`` of about ``most_rows`` rows, chosen by a hash of the id.

    Of either label at least about ``least_rows`` are taken, if there are as many, so rare toxic texts are learned from
    in a corpus of any size.
    """
    toxic = F.col("toxic") == 1
    counts = dict(labels.groupBy(toxic).count().collect())  # two rows
    shares = {own: sample_share(n, sum(counts.values()), most_rows, least_rows) for own, n in counts.items()}
    limit = F.when(toxic, shares.get(True, 0)).otherwise(shares.get(False, 0))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 60)) < limit).select("doc_id", "toxic").distinct()


def learn_lexicon(labelled: DataFrame, shortest: int = 4) -> list[tuple[str, bool]]:
    """Terms of toxic texts as (letters, whole word or not), strongest first.

    ``labelled`` has ``text`` and ``toxic``. Near copies count once, as they would
    otherwise make all their words look toxic. A term must be more frequent in toxic texts
    than chance explains, given how many terms are tried, and be hardly ever in others. Every such
    term is kept, unless a stronger one covers it.
    """
    labelled = labelled.where("text IS NOT NULL AND toxic IS NOT NULL")
    in_order = F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+")
    # The least hash of three words in a row: near copies mostly share it, other texts don't.
    triples = F.transform(F.sequence(F.lit(1), F.greatest(F.size("in_order") - 2, F.lit(1))), lambda k: F.xxhash64(F.slice("in_order", k, 3)))
    texts = (
        labelled.select((F.col("toxic") == 1).cast("long").alias("toxic"), in_order.alias("in_order"))
        .select("toxic", F.filter(F.array_distinct("in_order"), lambda w: F.length(w) >= shortest).alias("words"), F.array_min(triples).alias("likeness"))
        .dropDuplicates(["likeness"])
    ).checkpoint()
    n, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return []
    # A whole word ends in a space, a beginning does not.
    starts = F.flatten(F.transform("words", lambda w: F.transform(
        F.sequence(F.lit(shortest), F.least(F.length(w), F.lit(12)) + 1), lambda k: F.substring(F.concat(w, F.lit(" ")), 1, k)
    )))
    counts = texts.select("toxic", F.explode(F.array_distinct(starts)).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("all")
    ).where("bad > 2")
    rate, tried = toxic / n, 300 * n  # about as many different terms as texts bring
    gain = F.col("bad") * F.log(F.col("bad") / F.col("all") / rate)
    rows = counts.where((gain > math.log(tried / 0.01)) & (F.col("bad") > 0.9 * F.col("all"))).orderBy(
        F.desc("bad"), F.desc(F.length("term")), "term"
    ).select("term").collect()  # as many as the rows read can bear out
    kept: dict[str, None] = {}
    begun: set[str] = set()  # all beginnings of kept terms
    for (term,) in rows:
        beginnings = [term[:k] for k in range(1, len(term) + 1)]
        if term not in begun and not any(b in kept for b in beginnings):
            kept[term] = None
            begun.update(beginnings)
    return [(term.rstrip(" "), term.endswith(" ")) for term in kept]


@dataclass
class Automaton:
    """``step[state, symbol]`` is the next state, 0 for none; ``accept[state]`` is 2 * term + (1 if misspelled), or -1."""

    symbols: np.ndarray
    step: np.ndarray
    accept: np.ndarray


def fuzzy_automaton(terms: list[tuple[str, bool]], long: int = 6) -> Automaton:
    """All words within one edit of a term of ``long`` or more letters, or equal to a shorter one.

    A state is the set of (trie node, edits used) that a word can have reached. A node at the end of a
    beginning stays reached, whatever follows.
    """
    children: list[dict[int, int]] = [{}]
    ends: list[int] = [-1]
    lengths: list[int] = [0]  # of the longest term below
    for number, (term, _) in enumerate(terms):
        node = 0
        for byte in term.encode():
            lengths[node] = max(lengths[node], len(term))
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
                lengths.append(0)
            node = children[node][byte]
        lengths[node] = max(lengths[node], len(term))
        ends[node] = number

    def closed(reached: set[tuple[int, int]]) -> frozenset:
        more = {(child, 1) for node, edits in reached if edits == 0 and lengths[node] >= long for child in children[node].values()}
        reached = reached | more  # a letter left out
        return frozenset(x for x in reached if x[1] == 0 or (x[0], 0) not in reached)

    def follow(state: frozenset, byte: int) -> frozenset:
        out = set()
        for node, edits in state:
            if ends[node] >= 0 and not terms[ends[node]][1]:
                out.add((node, edits))
            if byte in children[node]:
                out.add((children[node][byte], edits))
            if edits == 0 and lengths[node] >= long:
                out.add((node, 1))  # a letter too many
                out |= {(child, 1) for child in children[node].values()}  # another letter
        return closed(out)

    def accepted(state: frozenset) -> int:
        return min((edits, 2 * ends[node] + edits) for node, edits in state if usable(node, edits))[1] if any(usable(*x) for x in state) else -1

    def usable(node: int, edits: int) -> bool:
        return ends[node] >= 0 and (edits == 0 or len(terms[ends[node]][0]) >= long)

    alphabet = sorted({b for term, _ in terms for b in term.encode()})
    symbols = np.zeros(256, np.int64)  # 0: any byte that no term has
    symbols[alphabet] = np.arange(1, len(alphabet) + 1)
    states = {frozenset(): 0, (start := closed({(0, 0)})): 1}
    rows, waiting = {0: [0] * (len(alphabet) + 1)}, [start]
    for state in waiting:
        row = []
        for byte in [-1, *alphabet]:
            after = follow(state, byte)
            if after not in states:
                states[after] = len(states)
                waiting.append(after)
            row.append(states[after])
        rows[states[state]] = row
    return Automaton(symbols, np.array([rows[k] for k in range(len(states))], np.int32), np.array([accepted(s) for s in states], np.int32))


def lexicon_automata(terms: list[tuple[str, bool]], most_terms: int = 200) -> list[Automaton]:
    """Automata for parts of the lexicon, each of bounded size, that accept words as terms of the whole lexicon."""
    automata = []
    for first in range(0, len(terms), most_terms):
        auto = fuzzy_automaton(terms[first : first + most_terms])
        auto.accept[auto.accept >= 0] += 2 * first
        automata.append(auto)
    return automata


def match_words(auto: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that the automaton accepts, by position in ``starts``, and what it accepts them as."""
    word, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts
    found, codes = [], []
    while len(word):
        over = at == ends[word]
        code = auto.accept[state[over]]
        found.append(word[over][code >= 0])
        codes.append(code[code >= 0])
        word, state, at = word[~over], state[~over], at[~over]
        state = auto.step[state, auto.symbols[data[at]]]
        alive = state > 0
        word, state, at = word[alive], state[alive], at[alive] + 1
    return np.concatenate([np.empty(0, np.int64), *found]), np.concatenate([np.empty(0, np.int32), *codes])


def match_lexicon(automata: list[Automaton], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``match_words`` for all automata; a word that several accept counts once, as the best spelled term."""
    found = [match_words(auto, data, starts, ends) for auto in automata]
    word = np.concatenate([np.empty(0, np.int64), *[f[0] for f in found]])
    codes = np.concatenate([np.empty(0, np.int32), *[f[1] for f in found]])
    order = np.lexsort((codes, codes % 2, word))
    word, codes = word[order], codes[order]
    first = np.diff(word, prepend=-1) > 0
    return word[first], codes[first]


def find_terms(docs: DataFrame, automata: list[Automaton], window: int = 60) -> DataFrame:
    """``doc_id`` and ``found`` for each row: the distinct (code, quoted) of its words.

    A word is quoted if a quotation mark stands in the ``window`` bytes on either side of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automata)  # grows with the lexicon, and so with the rows it is learned from

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[set[tuple[int, bool]]] = [set() for _ in range(batch.num_rows)]
            for block in text_blocks(pc.utf8_lower(batch.column("text").fill_null(""))):
                starts, ends = word_spans(block)
                word, codes = match_lexicon(shared.value, block.data, starts, ends)
                part = np.searchsorted(block.bounds, starts[word], "right") - 1
                for start, end, code, p in zip(starts[word].tolist(), ends[word].tolist(), codes.tolist(), part.tolist()):
                    before = block.data[max(start - window, int(block.bounds[p])) : start].tobytes()
                    after = block.data[end : min(end + window, int(block.bounds[p + 1]))].tobytes()
                    quoted = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
                    found[int(block.rows[p])].add((code, quoted))
            out = pa.array([[{"code": c, "quoted": q} for c, q in sorted(f)] for f in found], pa.list_(pa.struct([("code", pa.int32()), ("quoted", pa.bool_())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), out], ["doc_id", "found"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, found array<struct<code:int,quoted:boolean>>")


def score_toxicity(docs: DataFrame, labels: DataFrame, misspelled: float = 0.1, quotation: float = 0.25) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``found`` for each row of ``docs``.

    ``labels`` (``doc_id``, ``toxic``) are the rows to learn from. Each term adds the logarithm of how
    much more frequent it is in toxic documents than in others. A misspelling counts as if
    ``misspelled`` of a term's uses were so, against how often others have words that near it; in
    quotation, a term counts ``quotation`` times. Where nothing is found, the score is the share of
    toxic documents among such. NULL and empty texts have no terms. Repeated labels count again.
    """
    work_dir(docs.sparkSession)
    labels = labels.select("doc_id", "toxic").where("toxic IS NOT NULL")
    # The sample is small by its bound, so texts needn't be shuffled to meet it.
    terms = learn_lexicon(docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels)), "doc_id"))
    found = find_terms(docs, lexicon_automata(terms)).checkpoint()
    seen = found.join(labels, "doc_id").select((F.col("toxic") == 1).alias("toxic"), F.array_distinct("found.code").alias("codes"))
    # One row for each term, misspelled or not, and label.
    counts = {(r["code"], r["toxic"]): r["n"] for r in seen.select("toxic", F.explode_outer(F.when(
        F.size("codes") > 0, F.concat("codes", F.array(F.lit(-2)))).otherwise(F.array(F.lit(-1), F.lit(-2)))).alias("code"))
        .groupBy("code", "toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = counts.get((-2, True), 0), counts.get((-2, False), 0)
    none_bad, none_good = counts.get((-1, True), 0), counts.get((-1, False), 0)
    rate = (bad + 0.1) / (bad + good + 1)

    def weight(code: int) -> float:
        term = code - code % 2
        in_bad = (counts.get((term, True), 0) + rate) / (bad + 1) * (misspelled if code % 2 else 1)
        in_good = (counts.get((code, False), 0) + 1 - rate) / (good + 1)
        return max(0.0, math.log(in_bad / in_good))

    nothing = (none_bad + rate) / (none_bad + none_good + 1)
    prior = math.log(rate / (1 - rate))
    # One literal, however many terms there are.
    weights = F.split(F.lit(",".join(repr(float(w)) for w in [0.0, *map(weight, range(2 * len(terms)))])), ",").cast("array<double>")

    def add(total: Column, x: Column) -> Column:
        return total + F.get(weights, x["code"] + 1) * F.when(x["quoted"], quotation).otherwise(1.0)

    evidence = F.aggregate("found", F.lit(0.0), add)
    score = F.when(evidence > 0, 1 / (1 + F.exp(-prior - evidence))).otherwise(nothing)
    return found.select("doc_id", score.alias("score"), "found")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = in_fold(F.col("doc_id"))
    scored = score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
