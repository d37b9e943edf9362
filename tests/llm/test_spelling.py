"""Spelling variants, against a plain version that compares all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from ledgerlens.llm import spelling
from tests.llm.conftest import rows_of

RUN = re.compile("[A-Za-zÀ-ÿ]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_words(docs, least_count, every):
    counts = Counter()
    for row in docs.select("doc_id", "text").collect():
        for run in RUN.findall(row["text"] or ""):
            run = run.translate(UPPER)
            h = crc32(f"{row['doc_id']}:{run}".encode())
            if every and h % every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += len(run) >= 6
    return {w: n for w, n in counts.items() if n >= least_count}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = 0
    while same < len(a) and a[same] == b[same]:
        same += 1
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_groups(words, times=5):
    form, near = {}, {}
    for word, n in words.items():
        near[word] = [other for other in words if abs(len(other) - len(word)) < 2 and one_edit(word, other)]
        best = min(near[word], key=lambda o: (-words[o], o), default=None)
        form[word] = best if best and words[best] >= times * n else None
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n, len(near[word]), words.get(form[word])


@pytest.mark.parametrize("every", [0, 3])
def test_odd_documents(odd_docs, no_docs, every):
    found = spelling.frequent_words(odd_docs, least_count=2, typo_every=every)
    words = plain_words(odd_docs, 2, every)
    assert rows_of(found) == sorted(words.items(), key=repr)
    assert spelling.frequent_words(no_docs).count() == 0


def test_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    words = plain_words(docs, 5, 199)
    found = spelling.frequent_words(docs).cache()
    assert rows_of(found) == sorted(words.items(), key=repr)
    assert rows_of(spelling.group_spellings(found)) == sorted(plain_groups(words), key=repr)


def test_all_edits_are_found(spark):
    """Invented words of few letters, so that most have many neighbours and repeated letters; and a chain of forms."""
    rng = random.Random(2)
    words = {"".join(rng.choice("aéb") for _ in range(rng.randint(6, 9))): rng.choice([5, 6, 30, 200, 5000]) for _ in range(900)}
    words |= {"chained": 5, "chainedx": 25, "chainedxy": 125, "chainedxyz": 625, "chainedxyza": 3125, "chainedxyzab": 15625}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint").cache()
    want = sorted(plain_groups(words), key=repr)
    assert ("chained", "chainedx", "chainedxyzab", 5, 1, 25) in want
    assert rows_of(spelling.group_spellings(table)) == want
    assert spelling.group_spellings(table.limit(0)).count() == 0
