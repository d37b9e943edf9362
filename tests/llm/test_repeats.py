"""Repeated byte strings against a plain count of all strings."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from ledgerlens.llm import queries, substring_dedup
from tests.llm.conftest import rows_of


def plain_repeats(docs, length):
    texts = [(t or "").encode() for _, t in docs]
    n = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for (key, _), t in zip(docs, texts):
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if n[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and not gone[i - 1] for i in range(len(t)))
        yield key, len(t), sum(gone), spans, sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()


def found_repeats(docs, length):
    found = {r["text_hash"]: r for r in substring_dedup.find_repeats(docs, length=length).collect()}
    for r in docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("h")).collect():
        raw, hit = r["text"].encode(), found.get(r["h"])
        spans = hit["spans"] if hit else []
        yield r["doc_id"], len(raw), sum(s["last"] - s["first"] for s in spans), len(spans), sha256(bytes(hit["kept"]) if hit else raw).hexdigest()


def test_odd_documents(odd_docs, no_docs):
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.select("doc_id", "text").collect()]
    assert sorted(found_repeats(odd_docs, 200), key=repr) == sorted(plain_repeats(docs, 200), key=repr)
    assert substring_dedup.find_repeats(no_docs).count() == 0


def test_random_overlaps(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 900)
    monkeypatch.setattr(substring_dedup, "RANGE_BYTES", 2000)
    rng = random.Random(2)
    pieces = ["".join(rng.choice("abé ") for _ in range(rng.randint(1, 60))) for _ in range(30)]
    docs = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))) for i in range(150)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(found_repeats(table, 40)) == sorted(plain_repeats(docs, 40))


def test_tables(spark, tables):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    want = sorted(plain_repeats(docs, 200), key=repr)
    assert any(row[2] for row in want)
    assert rows_of(queries.repeated_strings(spark, tables)) == want
