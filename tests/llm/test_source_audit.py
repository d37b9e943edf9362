"""Distances between sources, against a plain version that counts with dictionaries."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import term_counts
from ledgerlens.llm.source_audit import compare_sources, share
from tests.llm.conftest import rows_of

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain(docs, least_docs, top=10):
    by_source, used_by = defaultdict(Counter), defaultdict(Counter)
    for row in docs.select("text", "lang", "source").collect():
        text, lang, source = (value or "" for value in row)
        terms = Counter(TERM.findall(text.translate(UPPER)))
        by_source[lang, source].update(terms)
        used_by[lang].update(terms.keys())
    for lang, used in used_by.items():
        kept = [t for t, n in used.items() if n >= least_docs]
        sources = sorted(s for l, s in by_source if l == lang)
        total = sum((by_source[lang, s] for s in sources), Counter())

        def shares(counts):
            n = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (n + 2 * len(kept)) for t in kept}

        p = {s: shares(by_source[lang, s]) for s in sources}
        usual = shares(total)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-f(p[s][t], usual[t]), t.encode()) for t in kept if by_source[lang, s][t] and p[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("least_docs", [1, 3, 1000])
def test_odd_documents(odd_docs, least_docs):
    found = compare_sources(odd_docs, least_docs)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    want = sorted(plain(odd_docs, least_docs), key=repr)
    assert rows_of(found) == want
    assert any(row[2] == "pair" for row in want)


def test_tables(spark, no_docs, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").repartition(3)
    want = sorted(plain(docs, 10), key=repr)
    assert {"pair", "term"} == {row[2] for row in want}
    assert rows_of(compare_sources(docs)) == want
    assert compare_sources(no_docs).count() == 0


def test_shares_are_exact():
    counts = np.array([0, 1, 7, 10**12, 3 * 10**14])
    total, terms = 4 * 10**14, 12345
    assert share(counts, total, terms).tolist() == [1 + 10**9 * (c + 2) // (total + 2 * terms) for c in counts.tolist()]


def test_terms_of_all_lengths():
    rng = np.random.default_rng(3)
    terms = [bytes(rng.integers(97, 99, n).tolist()) for n in rng.integers(1, 5, 3000)]
    terms += [b"x" * n for n in range(1, 70)] * 2 + [b"x" * 16 + b"y", b"x" * 15 + b"y", b"x" * 15 + b"z", b"y" * 5000]
    group, doc = rng.integers(0, 3, len(terms)), np.sort(rng.integers(0, 50, len(terms)))
    raw = np.frombuffer(b" ".join([*terms, term_counts.PADDING]), np.uint8)
    starts, lengths = term_counts.find_runs((raw != 32) & (raw != 0))
    at, n, docs = term_counts.count_terms(raw, starts, lengths, group, doc)
    found = {(g, t.encode()): (a, b) for g, t, a, b in zip(group[at].tolist(), term_counts.terms_at(raw, starts[at], lengths[at]).to_pylist(), n.tolist(), docs.tolist())}
    want = Counter(zip(group.tolist(), terms))
    assert len(at) == len(want)
    assert found == {key: (n, len({d for g, t, d in zip(group.tolist(), terms, doc.tolist()) if (g, t) == key})) for key, n in want.items()}
