"""Language-model scores: exact token counts, and better predictions than single tokens on held-out text."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from math import isclose, log10

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import queries, recurrent_lm


def plain_scores(docs):
    tokens = {}
    for i, (key, text) in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        tokens[i] = key, key is not None and zlib.crc32(str(key).encode()) % 7 == 2, [*words, None]
    counts = Counter(t for _, held, some in tokens.values() if not held for t in some)
    n, v = sum(counts.values()), len(counts)
    for key, held, some in tokens.values():
        yield key, held, len(some), sum(counts[t] > 0 for t in some), n, sum(log10((counts[t] + 1) / (n + v + 1)) for t in some)


def same(found, docs):
    got = sorted((tuple(r) for r in found.drop("score").collect()), key=repr)
    want = sorted(plain_scores(docs), key=repr)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert all(isclose(g[5], w[5], rel_tol=1e-9) for g, w in zip(got, want))


def test_tables(spark, tables):
    sf = tables.replace("sf0.001", "sf0.01")
    found = queries.document_likelihoods(spark, sf).cache()
    same(found, [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()])
    base, score, n = found.where("held_out").selectExpr("sum(base_score)", "sum(score)", "sum(n_tokens)").first()
    assert score > base + 0.1 * n


def test_odd_documents(odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "KNOWN_SHARE", 30)  # most words are then looked up in the count table
    same(recurrent_lm.score_documents(odd_docs), [(r["doc_id"], r["text"]) for r in odd_docs.select("doc_id", "text").collect()])
    assert recurrent_lm.score_documents(no_docs).count() == 0


def test_all_text_teaches(spark):
    """Three million tokens, which need more than one trainer."""
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.expr("repeat('some more words ', 25000)").alias("text"), F.lit(False).alias("held_out"))
    none = np.zeros(recurrent_lm.TAIL, np.int64)
    vocabulary = spark.sparkContext.broadcast(recurrent_lm.Vocabulary(np.array([1], np.uint64), np.array([40]), none, none))
    n_tokens = 40 * 75_001
    dealt = recurrent_lm.training_text(docs, vocabulary, n_tokens).groupBy("trainer", "round").agg((F.sum(F.octet_length("symbols")) / 2).alias("n")).toPandas()
    assert dealt["n"].sum() == n_tokens
    assert len(dealt) == 4 * recurrent_lm.ROUNDS and dealt.groupby("trainer")["n"].sum().max() < 1.5 * recurrent_lm.TRAINER_TOKENS


def test_weights_are_added_in_levels(spark, monkeypatch):
    """Nine trainers, of which a task may add up two; the mean is that of all of them."""
    monkeypatch.setattr(recurrent_lm, "ADDED", 2)
    monkeypatch.setattr(recurrent_lm, "ROUNDS", 1)
    monkeypatch.setattr(recurrent_lm, "train", lambda w, symbols: {name: value + symbols[0] for name, value in w.items()})
    text = spark.createDataFrame([(0, i, np.array([i * i], np.int16).tobytes()) for i in range(9)], "round int, trainer int, symbols binary")
    new = recurrent_lm._fit(text, {"a": np.zeros((2, 3), np.float32), "b": np.ones(4, np.float32)})
    mean = sum(i * i for i in range(9)) / 9
    assert np.allclose(new["a"], mean) and np.allclose(new["b"], 1 + mean)


def test_driver_gets_one_sum_of_weights(spark, monkeypatch):
    """However many trainers there are, the driver holds the weights of one."""
    text = spark.createDataFrame([(0, trainer, b"") for trainer in range(5)], "round int, trainer int, symbols binary")
    monkeypatch.setattr(recurrent_lm, "train", lambda w, symbols: w)
    fetched, collect = [], type(text).collect
    monkeypatch.setattr(type(text), "collect", lambda self: fetched.append(collect(self)) or fetched[-1])
    recurrent_lm._fit(text, {"a": np.ones(4, np.float32)})
    assert [row["n"] for rows in fetched for row in rows if "n" in row] == [5]


def test_probabilities_and_gradients():
    rng = np.random.default_rng(3)
    counts = rng.integers(1, 50, 3000)
    tokens = rng.integers(1 << 40, 1 << 63, 3000).astype(np.uint64)
    sorts = (tokens >> np.uint64(59)).astype(int)
    vocabulary = recurrent_lm.Vocabulary(tokens, counts, np.bincount(sorts, counts, 32), np.bincount(sorts, minlength=32))
    w = {name: value.astype(np.float64) for name, value in recurrent_lm.new_weights(vocabulary).items()}
    h = rng.normal(size=(1, recurrent_lm.HIDDEN))
    every = np.arange(recurrent_lm.HEAD * recurrent_lm.MEMBERS + recurrent_lm.TAIL)
    score, _ = recurrent_lm._outputs(w, np.repeat(h, len(every), 0), every)
    assert isclose(np.exp(score).sum(), 1, rel_tol=1e-6)
    grads = {name: np.zeros_like(value) for name, value in w.items()}
    _, dh = recurrent_lm._outputs(w, h, every[5:6], grads)
    step = np.zeros_like(h)
    step[0, 3] = 1e-5
    slope = (recurrent_lm._outputs(w, h + step, every[5:6])[0] - recurrent_lm._outputs(w, h - step, every[5:6])[0]) / 2e-5
    assert isclose(-slope[0], dh[0, 3], rel_tol=1e-4)
    lengths = np.array([3, 0, 40, 7])
    symbols = rng.integers(0, 2000, 50)
    together = recurrent_lm.log_likelihoods(w, symbols, lengths)
    alone = [recurrent_lm.log_likelihoods(w, s, np.array([len(s)]))[0] if len(s) else 0 for s in np.split(symbols, np.cumsum(lengths)[:-1])]
    assert np.allclose(together, alone)
