"""Toxicity scores for documents whose insults may be disguised.

Disguised words ("1d10t", "i d i o t", "idiooot") are read as a noisy channel: every character may
stand for several letters, separators and repetitions for none. A Viterbi search finds the reading
that a character model of the corpus finds likeliest. The restored words are then scored by how
well they and their beginnings told toxic from other documents among labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import hash_words, slices, texts

#: Labelled documents used for fitting, at most; chosen by a hash of their key.
MOST_LABELLED = 20_000
#: Letters of the character model: index 0 is the edge of a word.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
CLASSES = 64
_CLASS = np.zeros(256, np.int64)
for _i, _letter in enumerate(LETTERS):
    _CLASS[ord(_letter)] = _CLASS[ord(_letter.upper()) if len(_letter.upper()) == 1 and ord(_letter.upper()) < 256 else ord(_letter)] = _i + 1

#: What a character can stand for besides itself.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
SEPARATORS = " .-_*"
#: Log-probabilities of the channel: a disguise, a dropped separator, a dropped repetition.
DISGUISED, SEPARATED, REPEATED = -1.0, -0.5, -0.7
#: Words that are spelled out, mix letters and disguises, or hold a letter three times running; quotes
#: and brackets may enclose them. What is spelled out has a letter, or else it is a row of numbers.
SUSPECT = re.compile(
    r"(?<![^\s(\[{\"'*“„‘«])(?:(?=(?:[0-9@$!|+€£][ .\-_*])*[^\W\d_](?!\w))(?:(?:[^\W_]|[@$!|+€£])[ .\-_*]){2,}(?:[^\W_]|[@$!|+€£])(?!\w)"
    r"|(?=[^\W\d_]*[0-9@$!|+€£])(?=[0-9@$!|+€£]*[^\W\d_])[\w@$!|+€£]{3,20}(?=[.,;:?!)\]}\"'*”“’»]*(?!\S))"
    r"|(?=\w*(\w)\1\1)[^\W\d_]{4,40})")
WORD = re.compile(r"[^\W\d_]+")
#: Beginnings of words that count as evidence, by length.
STEMS = range(4, 9)
#: Imagined documents with the average share of toxic ones, added to the evidence for each word.
CAUTION = 4.0
REMEMBERED = 400_000


class Reader:
    """Finds the likeliest letters behind a disguised word."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(CLASSES, CLASSES, CLASSES) + 0.01
        self.log = np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()
        self.of = {letter: i + 1 for i, letter in enumerate(LETTERS)}

    def read(self, written: str) -> str:
        """Viterbi search; the state holds the last two letters and the last written character."""
        best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        before = ""
        for character in written.lower():
            options = [(character, 0.0)] if character in self.of else []
            options += [(letter, DISGUISED) for letter in DISGUISES.get(character, "")]
            dropped = SEPARATED if character in SEPARATORS else REPEATED if character == before else None
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in best.items():
                if dropped is not None or not options:
                    kept = after.get((a, b))
                    if kept is None or kept[0] < score + (dropped or -5.0):
                        after[a, b] = (score + (dropped or -5.0), text)
                row = self.log[a][b]
                for letter, cost in options:
                    c = self.of[letter]
                    total = score + cost + row[c]
                    if (b, c) not in after or after[b, c][0] < total:
                        after[b, c] = (total, text + letter)
            best = after
            before = character if character not in SEPARATORS else before
        return max((score + self.log[a][b][0], text) for (a, b), (score, text) in best.items())[1]


class Restorer(dict):
    """Words of a text, disguised ones restored; keeps readings found before."""

    def __init__(self, counts: np.ndarray):
        super().__init__()
        self.reader = Reader(counts)

    def __missing__(self, written: str) -> str:
        if len(self) > REMEMBERED:
            self.clear()
        text = self[written] = self.reader.read(written)
        return text

    def words(self, text: str) -> set[str]:
        found = set(WORD.findall(text.lower()))
        if suspects := {m[0] for m in SUSPECT.finditer(text)}:
            found.update(self[s] for s in suspects)
        return found


class WordScores(dict):
    """The strongest evidence in a word: of itself or of its beginnings."""

    def __init__(self, evidence: dict[str, float]):
        super().__init__()
        self.evidence = evidence

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        score = self[word] = max([self.evidence.get(f, 0.0) for f in features(word)])
        return score


def features(word: str) -> list[str]:
    """A word and its beginnings, which end in a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if n <= len(word))]


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow each other in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in slices(batches, "text"):
            c = _CLASS[np.frombuffer(("  " + "  ".join(texts(batch)) + " ").encode("latin-1", "replace"), np.uint8)]
            code = (c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:]
            total += np.bincount(code[(c[1:-1] > 0) | (c[2:] > 0)], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    # at most CLASSES ** 3 rows
    rows = docs.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(CLASSES**3)
    total[rows["code"]] = rows["n"]
    # after a word's edge, what came before it doesn't matter
    cube = total.reshape(CLASSES, CLASSES, CLASSES)
    cube[:, 0, :] = cube[:, 0, :].sum(axis=0)
    return total


def weigh_words(labelled: DataFrame, letters: np.ndarray) -> tuple[dict[str, float], float]:
    """Cautious share of toxic documents among those with a word or beginning, and their share overall.

    ``labelled`` has ``text`` and ``toxic``. Near copies of one document would make its chance words
    look telling, so texts that agree in one of two min-hashes of word pairs count once.
    """

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = texts(batch)
            words, counts = hash_words(values)
            pairs = words * np.uint64(3)
            pairs[:-1] += words[1:]
            ends = np.cumsum(counts).tolist()
            spans = [pairs[a : b - 1] if b - a > 1 else pairs[a:b] for a, b in zip([0, *ends], ends)]
            pick = lambda factor: pa.array([int((s * np.uint64(factor)).min().view(np.int64)) if len(s) else 0 for s in spans], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pick(0x9E3779B97F4A7C15), pick(0xC2B2AE3D27D4EB4F)], ["text", "toxic", "s1", "s2"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, seen = Restorer(letters), {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(texts(batch), batch.column("toxic").to_pylist()):
                seen[toxic].update({f for word in restorer.words(text) for f in features(word)} | {""})
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([seen[y][f] for f in names], pa.int64()) for y in (0, 1))], ["feature", "clean", "toxic"])

    marked = labelled.select("text", "toxic").mapInArrow(signatures, "text string, toxic int, s1 bigint, s2 bigint")
    different = marked.dropDuplicates(["s1", "toxic"]).dropDuplicates(["s2", "toxic"])
    sums = different.mapInArrow(count, "feature string, clean bigint, toxic bigint").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # bounded by the words of MOST_LABELLED documents; only features that lean to toxic are needed
    rows = sums.where((F.col("toxic") > F.col("clean")) & (F.col("toxic") > 1) | (F.col("feature") == "")).toPandas()
    total = rows[rows["feature"] == ""]
    share = (float(total["toxic"].sum()) + 1) / (float(total["toxic"].sum() + total["clean"].sum()) + 10)
    rows = rows[rows["feature"] != ""]
    # a beginning says something of its own only if several words share it
    main: dict[str, int] = {}
    for word, n in zip(rows["feature"], rows["toxic"]):
        for stem in features(word)[1:] if word[-1] != "-" else ():
            main[stem] = max(main.get(stem, 0), n)
    rows = rows[np.array([2 * main.get(name, 0) <= n for name, n in zip(rows["feature"], rows["toxic"])], bool)]
    weight = (rows["toxic"] + CAUTION * share) / (rows["toxic"] + rows["clean"] + CAUTION)
    return dict(zip(rows["feature"], weight)), share


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 3, held_out: int = 1) -> DataFrame:
    """``key``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score of 0.7 or more) for each row of ``docs``.

    Rows whose crc32 of the key, as text, leaves ``held_out`` when divided by ``folds`` teach
    neither labels nor letters. At most ``MOST_LABELLED`` labelled documents are used for fitting;
    if labels contradict each other, toxic wins. Null and empty texts get a little less than the
    average share of toxic documents. Rows that repeat a key are scored one by one; a missing key
    is never held out.
    """
    fold = F.coalesce(F.crc32(F.col(f"`{key}`").cast("string")) % folds == held_out, F.lit(False))
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), fold.alias("held_out"))
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).where(F.crc32(F.col("doc_id").cast("string")) % folds != held_out)
    known = known.groupBy(F.col("doc_id").alias("key")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("key")).limit(MOST_LABELLED)
    letters = count_letters(rows.where(~F.col("held_out")))
    evidence, share = weigh_words(rows.where(~F.col("held_out")).join(F.broadcast(known), "key"), letters)
    shared = docs.sparkSession.sparkContext.broadcast((letters, evidence))
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, scores = Restorer(shared.value[0]), WordScores(shared.value[1])
        for batch in slices(batches, "text"):
            found = [max(map(scores.__getitem__, restorer.words(value)), default=0.0) for value in texts(batch)]
            # without evidence, a document is a little less likely toxic than the average one
            values = np.maximum(np.array(found), 0.9 * share)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("held_out"), pa.array(values)], ["key", "held_out", "score"])

    scored = rows.mapInArrow(score, f"key {kind}, held_out boolean, score double")
    return scored.select(F.col("key").alias(key), "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
