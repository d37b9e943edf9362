"""The n-gram join against comparing all pairs of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerlens.llm import ngram_join
from ledgerlens.llm.batches import filled
from ledgerlens.llm.ngram_join import link_documents
from tests.llm.conftest import rows_of


def plain_components(docs, size=4, percent=85):
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if group[i] != group[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (i, _) in zip(group, docs):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted(((i, len(s), least.get(g)) for (i, _), s, g in zip(docs, sets, group)), key=repr)


def pairs(frame):
    return [(r["doc_id"], r["text"]) for r in frame.select("doc_id", "text").collect()]


def test_odd_documents(odd_docs, no_docs):
    assert rows_of(link_documents(odd_docs)) == plain_components(pairs(odd_docs))
    assert link_documents(no_docs).count() == 0


@pytest.mark.parametrize("part, shingles", [(256, 2_000_000), (5, 300)])
def test_chains_of_edited_copies(spark, part, shingles, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART", part)
    monkeypatch.setattr(ngram_join, "RANGE_SHINGLES", shingles)
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 14)):
            texts.append(" ".join(words))
            if rng.random() < 0.8:
                words = list(words)
                words[rng.randrange(len(words))] = f"v{rng.randint(0, 10**6)}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).cache()
    assert rows_of(link_documents(docs)) == plain_components(pairs(docs))


def test_words_that_polynomial_hashes_confuse(spark):
    """Made-up words: Thue-Morse words of two letters, and zero bytes at the end of a word."""
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    texts = [f"{one} x", f"{other} x", f"{one.upper()} x", "a\x00 y", "b y", " ".join([one, other] * 4), " ".join([one] * 8), "a\x00 b c d b b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert rows_of(link_documents(docs)) == plain_components(pairs(docs))


def test_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    want = plain_components(pairs(docs))
    assert any(i != c for i, _, c in want)
    assert rows_of(link_documents(docs)) == want


def test_empty_hash_ranges_get_no_row():
    """5000 hashes in a million ranges, as in a very large corpus, make 5000 rows per chunk at most."""
    part = np.sort(np.random.default_rng(1).integers(0, 10**6, 5000))
    used, cut = filled(part, always=0)
    assert len(used) == len(cut) <= 5001 and used[0] == 0
    assert all((part[a:b] == p).all() for p, (a, b) in zip(used, cut)) and sum(b - a for a, b in cut) == len(part)
