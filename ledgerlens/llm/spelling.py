"""Grouping rare spellings with the frequent word that they are one edit away from.

Two words that differ by one edit share all but a small part. Each word is cut into disjoint
chunks, and the join looks for words that hold all chunks but one. The shorter word of a pair gives its own chunks, the
longer one the grams that lie where these chunks can be after one edit, shifted by one position at most. Every
match is then checked letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import LOWER_ASCII, only, slices, texts
from ledgerlens.llm.storage import stored
from ledgerlens.llm.term_counts import PADDING, count_terms, find_runs, terms_at

#: Shortest word, in characters, and its least number of occurrences.
LEAST_CHARS = 6
LEAST_COUNT = 5
#: How many times as frequent a form must be.
TIMES = 5
#: Text counted at once, in bytes.
COUNTED_BYTES = 6 << 20
#: One word in so many occurrences loses a letter, so that the result can be checked on known misspellings; 0 for none.
TYPO_EVERY = 199

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_WIDE = 0xC3  # first of the two bytes of U+00C0 to U+00FF


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of_runs(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, before: np.ndarray) -> np.ndarray:
    """crc32 of each run of bytes that follows a text whose crc32 is ``before``; all runs advance together."""
    order = np.argsort(-lengths, kind="stable")
    state, at, shorter = ~before[order].astype(np.uint32), starts[order], -lengths[order]
    for step in range(int(lengths.max(initial=0))):
        n = int(np.searchsorted(shorter, -step))  # runs with more than ``step`` bytes
        state[:n] = _CRC[(state[:n] ^ raw[at[:n] + step]) & 255] ^ state[:n] >> np.uint32(8)
    out = np.empty_like(state)
    out[order] = ~state
    return out


def _count_batches(key: str, text: str, least_chars: int, typo_every: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, COUNTED_BYTES):
            values = [value.encode() for value in texts(batch, text)]
            raw = np.frombuffer(b"\n".join([*values, PADDING]).translate(LOWER_ASCII), np.uint8)
            wide = raw == _WIDE
            inside = _LETTER[raw] | wide
            inside[1:] |= wide[:-1]
            starts, lengths = find_runs(inside)
            n_wide = np.concatenate([[0], np.cumsum(wide)])
            long = lengths - (n_wide[starts + lengths] - n_wide[starts]) >= least_chars
            starts, lengths = starts[long], lengths[long]
            if typo_every:
                ends = np.cumsum([len(value) + 1 for value in values])
                prefix = np.array([crc32(f"{name}:".encode()) for name in batch.column(key).to_pylist()], np.uint32)
                hashes = crc32_of_runs(raw, starts, lengths, prefix[np.searchsorted(ends, starts, side="right")])
                hit = hashes % typo_every == 0
                changed = []
                for start, length, value in zip(starts[hit].tolist(), lengths[hit].tolist(), hashes[hit].tolist()):
                    word = raw[start : start + length].tobytes().decode()
                    at = value % len(word)
                    if len(word) > least_chars:
                        changed.append((word[:at] + word[at + 1 :]).encode())
                added = np.frombuffer(b" ".join([*changed, PADDING]), np.uint8)
                sizes = np.array([len(word) for word in changed], np.int64)
                starts = np.concatenate([starts[~hit], len(raw) + np.cumsum(sizes + 1) - sizes - 1])
                lengths = np.concatenate([lengths[~hit], sizes])
                raw = np.concatenate([raw, added])
            none = np.zeros(len(starts), np.int64)
            at, n, _ = count_terms(raw, starts, lengths, none, none)
            yield pa.RecordBatch.from_arrays([terms_at(raw, starts[at], lengths[at]), pa.array(n, pa.int64())], ["word", "n"])

    return count


def frequent_words(docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT, typo_every: int = TYPO_EVERY) -> DataFrame:
    """``word`` and its occurrences ``n``: runs of letters up to U+00FF, with A-Z in lower case.

    With ``typo_every``, a word loses one letter in those documents where the crc32 of ``<key>:<word>`` is a multiple
    of it. Null counts as an empty text, repeated rows count each.
    """
    counted = only(docs, key, text).mapInArrow(_count_batches(key, text, least_chars, typo_every), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


CHUNKS = 4


def _without_chunk(length: Column, skipped: int, shift: int) -> Column:
    """What ``word`` holds of the chunks of a word of ``length`` characters, all but the one ``skipped``.

    Chunks behind the skipped one lie ``shift`` positions further on.
    """
    cut = lambda i: (length * i / CHUNKS).cast("int")
    head = F.substring("word", F.lit(1), cut(skipped))
    tail = F.substring("word", cut(skipped + 1) + 1 + shift, length)
    return F.struct(length.alias("length"), F.lit(skipped).alias("skipped"), head.alias("head"), tail.alias("tail"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words that differ by one inserted, deleted or replaced character, each in both orders.

    ``words`` has columns ``word`` (no value twice, at least four characters) and ``n``; ``n`` of ``b`` is returned as well.
    """
    own = F.char_length("word")
    chunks = words.select("word", "n", F.explode(F.array(*(_without_chunk(own, i, 0) for i in range(CHUNKS)))).alias("key"))
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"),
                         F.explode(F.array(*(_without_chunk(own - s, i, s) for i in range(CHUNKS) for s in (0, 1)))).alias("key"))
    met = chunks.join(grams, "key").where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    same = F.char_length("word") == F.char_length("other")
    one_way = F.struct(F.col("word").alias("a"), F.col("other").alias("b"), F.col("other_n").alias("n"))
    back = F.struct(F.col("other").alias("a"), F.col("word").alias("b"), F.col("n").alias("n"))
    # words of one length meet in both orders, and only without the chunk that differs
    return met.select(F.explode(F.when(same, F.array(one_way)).otherwise(F.array(one_way, back))).alias("pair")).select("pair.*")


def group_spellings(words: DataFrame, times: int = TIMES) -> DataFrame:
    """The form and root of each word, for ``words`` with columns ``word`` and ``n``.

    A word's form is the most frequent word one edit away (ties: the first by code point), if it is at least ``times``
    as frequent (``times`` above 1). The root is reached by following forms. Returns ``word``, ``form`` (null if none), ``root``,
    ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    pairs = near_words(words).dropDuplicates(["a", "b"])
    best = pairs.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("best"))
    fits = -F.col("best.less") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n"))
    found = stored(found, "spellings")
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``root`` to the end. Each round doubles the steps taken; forms grow more frequent, so there are no circles."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links
