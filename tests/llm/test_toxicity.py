"""Toxicity scores on held-out documents, and the restoring of disguised words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.llm import toxicity


def test_held_out_and_disguised(spark, odd_docs, no_docs):
    """The sentences and the two insults are made up for this test."""
    rng = random.Random(4)
    plain = ["morning", "river", "window", "letter", "garden", "the", "of", "and", "paper", "idea", "clover", "into"]
    rows = []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(30)]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(["idiot", "clown"])
        rows.append((i, " ".join(words), int(toxic)))
    disguised = ["1d10t", "i d i o t", "idiooot", "cl0wn.", "c.l.o.w.n", "clooown", "1 d 1 0 t", "(1d10t)", '"1d10t"', "«c l 0 w n»"]
    new = [(1000 + i, f"the garden and {w} of the river", None) for i, w in enumerate(disguised)]
    new += [(2000 + i, t, None) for i, t in enumerate(["the r1ver of paper", "a b c d", "gaaarden", None, "", "1,000 ideas", "1 2 3 4 (r1ver)"])]
    table = spark.createDataFrame(rows + new, "doc_id long, text string, toxic int")
    labels = table.where("toxic is not null").select("doc_id", F.col("toxic"), F.lit(1).alias("text"))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(table, labels).collect()}
    assert all(found[i]["predicted"] == t for i, _, t in rows)
    assert [found[i]["predicted"] for i, _, _ in new] == [1] * 10 + [0] * 7
    assert 0.2 < sum(r["held_out"] for r in found.values()) / len(found) < 0.45
    assert toxicity.score_toxicity(no_docs, labels).count() == 0
    odd = toxicity.score_toxicity(odd_docs, labels.limit(0))
    assert odd.count() == odd_docs.count() and odd.where("predicted = 1 or score is null or held_out is null").isEmpty()
