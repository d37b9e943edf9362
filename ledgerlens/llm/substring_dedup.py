"""Removal of long byte strings that occur more than once in a corpus.

Comparing every position of a corpus with every other would move many times its size. Instead, each
string of ``length`` bytes is stood for by the least hash among the shorter pieces inside it, its
anchor. Equal strings have equal anchors, and neighbouring strings mostly share one, so a few
anchors per hundred bytes decide which texts can hold a repeat at all. Only for the strings
under a repeated anchor are polynomial prefix hashes compared, in hash ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import _BASE, _UNBASE, filled, mixed, powers, slices
from ledgerlens.llm.storage import stored

#: Bytes in the pieces that anchors are chosen from, as a share of the string length.
PIECE = 4
#: Text in one chunk, and text per hash range.
CHUNK_BYTES, RANGE_BYTES = 2 << 20, 4 << 20


class Text:
    """Hashes of all substrings of one text, from running polynomial sums."""

    def __init__(self, raw: bytes):
        data = np.frombuffer(raw, np.uint8)
        self.size = len(data)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, self.size), out=self.sums[1:])

    def hashes(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position."""
        n = max(0, self.size - length + 1)
        return mixed((self.sums[length:] - self.sums[:n]) * powers(_UNBASE, n)) if n else np.zeros(0, np.uint64)

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The anchor of each string of ``length`` bytes, and the anchors that pieces provide, one for each piece."""
        pieces = self.hashes(length // PIECE)
        width = length - length // PIECE + 1
        if len(pieces) < width:
            return pieces[:0], pieces[:0]
        least = _sliding(pieces, width, np.minimum)
        around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        return least, pieces[_sliding(around, width, np.maximum) == pieces]


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Least or greatest of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _repeated_strings(texts: list[str], marks: list, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, text numbers and positions of the strings whose anchor is among the marks of their text."""
    hashes, owner, at = [], [], []
    for i, (text, anchors) in enumerate(zip(texts, marks)):
        whole = Text(text.encode())
        least, _ = whole.anchors(length)
        starts = np.flatnonzero(np.isin(least, np.asarray(anchors, np.int64).view(np.uint64)))
        hashes.append(whole.hashes(length)[starts])
        owner.append(np.full(len(starts), i, np.int32))
        at.append(starts)
    return np.concatenate(hashes), np.concatenate(owner), np.concatenate(at)


def find_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Texts that hold a repeat: ``text_hash``, ``spans`` (merged byte ranges) and ``kept`` (the other bytes).

    A byte lies in a repeat if ``length`` bytes around it start anywhere else as well: in another
    row, in an equal text, or elsewhere in its own text, overlaps included. ``text_hash`` is
    ``xxhash64`` of the text, so equal texts have one row here. Null and shorter texts hold none.
    """
    source = docs.select(F.xxhash64(F.col(f"`{text}`")).alias("text_hash"), F.col(f"`{text}`").alias("text")).where(F.octet_length("text") >= length)

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [Text(value.encode()).anchors(length)[1].view(np.int64) for value in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("text_hash"), pa.array(found, pa.list_(pa.int64()))], ["text_hash", "anchors"])

    anchors = stored(source.mapInArrow(anchor, "text_hash bigint, anchors array<bigint>"), "anchors")
    copies = anchors.groupBy("text_hash").agg(F.count("*").alias("copies"))
    single = anchors.select("text_hash", F.explode("anchors").alias("anchor"))
    shared = single.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    marks = single.distinct().join(shared, "anchor").groupBy("text_hash").agg(F.collect_list("anchor").alias("marks")).join(copies, "text_hash")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts in numbered chunks, so that answers about them find their way back."""
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", CHUNK_BYTES):
            whole = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column) for column in batch.columns]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *whole], ["chunk", *batch.schema.names])
            number += 1

    texts = source.join(marks, "text_hash").dropDuplicates(["text_hash"]).select("text_hash", "text", "marks", "copies")
    chunks = stored(texts.mapInArrow(pack, "chunk bigint, text_hash array<bigint>, text array<string>, marks array<array<bigint>>, copies array<bigint>"), "repeat-chunks")
    size = chunks.select(F.sum(F.aggregate("text", F.lit(0).cast("bigint"), lambda n, t: n + F.length(t)))).first()[0] or 0
    n_ranges = int(size) // RANGE_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, n = np.unique(_repeated_strings(row["text"], row["marks"], length)[0], return_counts=True)
                used, cut = filled(_range_of(hashes, n_ranges))
                yield pa.RecordBatch.from_arrays([
                    pa.array(used, pa.int32()), pa.array([row["chunk"]] * len(used), pa.int64()),
                    pa.array([hashes[a:b].tobytes() for a, b in cut], pa.binary()), pa.array([np.packbits(n[a:b] > 1).tobytes() for a, b in cut], pa.binary())], ["part", "chunk", "hashes", "twice"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """For each chunk, which of its hashes in this range occur again."""
        hashes = [np.frombuffer(h, np.uint64) for h in rows["hashes"]]
        _, at, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        again = np.split(n[at] > 1, np.cumsum([len(h) for h in hashes])[:-1])
        both = [np.packbits(a | np.unpackbits(np.frombuffer(t, np.uint8), count=len(a)).astype(bool)).tobytes() for a, t in zip(again, rows["twice"])]
        return pd.DataFrame({"part": rows["part"], "chunk": rows["chunk"], "again": both})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, owner, at = _repeated_strings(row["text"], row["marks"], length)
                distinct, back = np.unique(hashes, return_inverse=True)
                used, cut = filled(_range_of(distinct, n_ranges))
                answers = {a["part"]: a["again"] for a in row["answers"]}
                again = np.concatenate([np.unpackbits(np.frombuffer(answers[p], np.uint8), count=b - a) for p, (a, b) in zip(used.tolist(), cut)]).astype(bool)[back]
                again |= np.array(row["copies"])[owner] > 1
                owner, at = owner[again], at[again]
                edges = np.searchsorted(owner, np.arange(len(row["text"]) + 1))
                found = []
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    if b > a:
                        new = np.flatnonzero(np.diff(at[a:b]) > length)
                        starts, ends = at[a:b][np.concatenate([[0], new + 1])], at[a:b][np.concatenate([new, [b - a - 1]])] + length
                        raw = row["text"][i].encode()
                        kept = b"".join(raw[x:y] for x, y in zip([0, *ends.tolist()], [*starts.tolist(), len(raw)]))
                        found.append({"text_hash": row["text_hash"][i], "spans": [{"first": x, "last": y} for x, y in zip(starts.tolist(), ends.tolist())], "kept": kept})
                kind = pa.schema([("text_hash", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("kept", pa.binary())])
                yield pa.RecordBatch.from_pylist(found, kind)

    dealt = chunks.select("chunk", "text", "marks").mapInArrow(deal, "part int, chunk bigint, hashes binary, twice binary")
    answers = dealt.groupBy("part").applyInPandas(compare, "part int, chunk bigint, again binary")
    answers = answers.groupBy("chunk").agg(F.collect_list(F.struct("part", "again")).alias("answers"))
    return chunks.join(answers, "chunk").mapInArrow(cut, "text_hash bigint, spans array<struct<first:bigint,last:bigint>>, kept binary")


def _range_of(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """The range of each hash, from 0; ranges follow the order of hashes and have equal width."""
    return (hashes // np.uint64(((1 << 64) - 1) // n_ranges + 1) if n_ranges > 1 else np.zeros(len(hashes))).astype(np.int64)
