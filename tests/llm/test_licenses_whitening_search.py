"""License scan, whitening and lexical search against plain-Python versions.

All texts, queries and vectors below are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dimcraft.llm import lexical_search, license_rules, license_scan, whitening

LOWER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


# ---------------------------------------------------------------- licenses

NOTICES = {
    "Released under the MIT License.": "mit", "Licensed under the Apache License,\n# Version 2.0": "apache-2",
    "/* SPDX-License-Identifier: GPL-2.0-or-later */": "gpl-2", "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4",
    "This is licensed under the GNU General Public License, version 3.": "gpl-3", "the GNU Lesser General Public License v2.1": "lgpl-2.1",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the Foo Bar License": "unknown", "A Mit student had license to open the general library": "", "Ünder the émit license": "",
}


def test_rules_find_notices_names_and_addresses(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    got = {r.doc_id: ",".join(p.label for p in r.stated) for r in license_scan.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(NOTICES))] == list(NOTICES.values())


def test_keywords_of_a_rule_are_words_of_its_pattern():
    rules = license_rules.standing_rules()
    assert len(rules) > 300
    for rule in rules:
        assert all(re.search(rf"(?<![a-z]){k}(?![a-z])", rule.pattern.pattern.decode()) for k in rule.keywords), rule


def test_earlier_rules_suppress_what_lies_within(spark):
    rules = [license_rules.rule("long", "a", "a b c", 1.0), license_rules.rule("short", "b", "b", 0.5), license_rules.rule("wide", "c", "b c d", 0.5)]
    docs = spark.createDataFrame([(1, "a b c d b"), (2, None), (None, "b"), (2, "x")], "doc_id long, text string")
    got = sorted(license_scan.scan_licenses(docs, rules=rules).collect(), key=lambda r: (r.doc_id or 0, r.n_words))
    assert [[(p.start, p.end, p.label) for p in r.stated] for r in got] == [[(0, 1, "short")], [(0, 3, "long"), (1, 4, "wide"), (4, 5, "short")], [], []]


def test_long_texts_are_scanned_in_parts_without_a_seam(monkeypatch):
    rng = random.Random(3)
    text = " ".join(rng.choices([*NOTICES, "cc by nc cc by nc", "é 日本", "under the", "words"], k=400)).encode()
    gates: dict[bytes, list] = {}
    for number, rule in enumerate(license_rules.standing_rules()):
        gates.setdefault(rule.keywords[0].encode(), []).append((number, rule))
    phrases = {f" {p} ".encode(): label for p, label in license_scan.PHRASES.items()}
    whole = license_scan.scan_text(text, phrases, gates)
    words = split(text.decode())
    wanted = sorted((k, label) for p, label in license_scan.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
    assert whole[:2] == (len(words), wanted)
    parts = license_scan.word_parts
    monkeypatch.setattr(license_scan, "word_parts", lambda t: parts(t, 3000))
    assert license_scan.scan_text(text, phrases, gates) == whole


# ---------------------------------------------------------------- whitening

@pytest.mark.parametrize("values", [[3.0], [1.0, 1.0], [4.0, 4, 4, 0, 0], [2.0] * 7 + [1.0] * 5 + [0.0] * 9, list(10.0 ** -np.arange(0, 9, 0.25)), [5.0] * 40])
def test_components_equal_those_of_a_full_decomposition(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    found, directions = whitening.top_components((matrix + matrix.T) / 2, 8)
    wanted = [v for v in values if v > 1e-12 * sum(values)][:8]
    assert np.allclose(found, wanted, atol=1e-12 * sum(values))
    assert np.allclose(directions.T @ directions, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ directions, directions * found, atol=1e-12 * sum(values))


def test_whitening_matches_numpy_and_leaves_out_broken_vectors(spark):
    x = np.random.default_rng(4).standard_normal((300, 12)) * np.arange(1, 13)
    rows = [(i % 290, [float(c) for c in v], "x") for i, v in enumerate(x)]
    broken = [(900, None, "x"), (901, [1.0] * 11 + [None], "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, "x"), (904, [1.0], "x"), (905, [], "x")]
    df = spark.createDataFrame(rows + broken, "vec_id long, embedding array<double>, vector string").repartition(5)
    got = whitening.whiten(df).toPandas()
    whole = np.floor(1024 * x).astype(np.int64) + 100_000
    assert len(got) == 300 * 8 and set(got["n"]) == {300} and got["identity_error"].max() < 1e-12
    deviation = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert Counter(got["deviation"]) == Counter(np.repeat(deviation, 8).tolist())
    e = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert np.allclose(got.groupby("component")["explained"].first(), e[:8] / e.sum(), rtol=1e-9)
    assert not whitening.whiten(df.where("vec_id > 900")).where("deviation <> 0").count()
    assert whitening.whiten(df.limit(0)).count() == 0


def test_deviation_is_exact_or_null():
    x = np.array([[5, 5], [1 << 40, 5], [1 << 30, 7]])
    n = 3
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert whitening.exact_deviation(x, n, x.sum(axis=0)) == [e if e < 1 << 63 else None for e in exact]


# ---------------------------------------------------------------- lexical search

def ranked(docs: list[tuple], items: list[tuple], k: int) -> dict:
    counts = [(i, Counter(split(t))) for i, t in docs]
    filled, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    queries: dict = {}
    for item, text in items:
        queries.setdefault(item, set()).update(split(text))
    out = {}
    for item, terms in queries.items():
        best: dict = {}
        for doc, c in counts:
            if doc is not None and c:
                m = 10 + 90 * sum(c.values()) * filled // total
                s = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
                best[doc] = max(s, best.get(doc, 0))
        listed = sorted((-s, d) for d, s in best.items() if s > 0)[:k]
        if listed:
            out[item] = [(r, d, -s) for r, (s, d) in enumerate(listed, 1)]
    return out


@pytest.mark.parametrize("most_terms", [1 << 17, 15])
def test_search_ranks_like_a_plain_loop(spark, most_terms, monkeypatch):
    monkeypatch.setattr(lexical_search, "MOST_SUMS", 700)
    rng = random.Random(6)
    pool = ["The", "the", "apple", "ÄPFEL", "äpfel", "x1", "日本", "don't", "Zebra", "kiwi", "plum", "fig", "date", "lime"]
    docs = [(i, " ".join(rng.choices(pool, k=rng.randint(0, 30)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, " ,.!"), (None, "apple fig"), (5, "fig fig"), (5, docs[5][1]), (63, "kiwi " * 700_000), *((k, "lime date") for k in range(70, 90))]
    items = [(i % 12, " ".join(rng.choices(pool, k=6))) for i in range(15)] + [(20, None), (21, "..."), (22, "unheard"), (None, "plum"), (23, "lime")]
    spark_docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string").repartition(4)
    found: dict = {}
    for r in lexical_search.lexical_search(spark_docs, spark.createDataFrame(items, "item_id long, text string"), most_terms=most_terms).collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    assert {i: sorted(rows) for i, rows in found.items()} == ranked(docs, items, 10)


def test_common_terms_are_added_once():
    rng = random.Random(7)
    shared = [list(range(10 * g, 10 * g + 8)) for g in range(4)]
    queries = [sorted({*shared[i % 4], *rng.sample(range(40, 60), 3)}) for i in range(20)]
    plan = lexical_search.shared_sums([q[:] for q in queries], 60)
    sums = np.zeros((plan.size, 3), np.int64)
    sums[:60] = np.random.default_rng(1).integers(0, 1 << 40, (60, 3))
    wanted = np.array([sums[q].sum(axis=0) for q in queries])
    assert (plan.evaluate(sums) == wanted).all()
    assert plan.size - 60 + len(plan.nodes) < sum(map(len, queries)) / 2


def test_no_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "apple")], "item_id long, text string")
    assert lexical_search.lexical_search(none, items).count() == 0
    assert lexical_search.lexical_search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
