"""Small tables that the tests build, among them the rows that usually break text code."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, part int, ids string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: null and empty fields, very long texts, ties, repeats, clashing column names."""
    rng = random.Random(5)
    words = ["the", "of", "Réponse", "größe", "ciónes", "thing", "and", "Über", "naïve", "漢字", "a-b", "x1", "1,000", "E.", "***", "🙂"]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = sentence(70)
    texts = [None, "", " ", "\n", "\n\n a \n", "one", "\t tab\x0bfeed ", "nul\x00 byte", "\x1c \x85 \xa0 odd spaces", "<s> ▁ <0x0A> <|endoftext|>",
             shared, shared, shared.upper(), f"{sentence(40)}\n{shared}", f"{shared}\n{sentence(30)}\n{shared}", "ab " * 9000, "x" * 30000,
             *(sentence(rng.randint(1, 120)) for _ in range(40)), *(f"{shared} {sentence(3)}" for _ in range(8))]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["web", "book", None]), None if t is None else len(t), "k", 1, "i") for i, t in enumerate(texts)]
    rows += [rows[12], rows[20], (20, "another text of document 20", None, None, 3, "k", 1, "i"), (None, shared, "en", "web", 9, "k", 1, "i"), (None, None, None, None, None, None, None, None)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows_of(frame, *columns):
    """Rows as sortable tuples, for comparison as multisets."""
    return sorted((tuple(r) for r in (frame.select(*columns) if columns else frame).collect()), key=repr)
