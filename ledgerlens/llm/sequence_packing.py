"""Packing documents into training sequences of one length, with few cuts and no padding.

A document longer than the window fills whole sequences first. What is left of each document
has some length below the window; combinations of two or three such lengths fill a sequence exactly. How
often to use each combination is a non-negative least squares problem: together they should use up
each length as often as it occurs. The solution is rounded to what is there, and the rest is laid end to
end, longest first, and cut at the window. Tasks pack blocks of documents on their own, so nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlens.llm.batches import kept, only, slices, texts
from ledgerlens.llm.byte_level import ids_follow_merges, token_bytes

#: Ids packed together; documents are never split over blocks, so a longer one makes a longer block.
BLOCK_IDS = 8 << 20
#: Ids handed to Spark at once.
OUTPUT_IDS = 1 << 20
#: Steps towards the least squares solution.
STEPS = 60
#: How byte-level tokenizers split text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# --- ids -------------------------------------------------------------------------------------


class ByteLevelIds:
    """Ids of a byte-level tokenizer file, by a faster library where that gives the same ids.

    It does if ids follow the order of merges. It refuses very long runs of white space, which the
    file's own library then encodes.
    """

    def __init__(self, tokenizer: str):
        self.full = Tokenizer.from_str(tokenizer)
        config = json.loads(tokenizer)
        ranks = {token_bytes(token): i for token, i in config["model"]["vocab"].items()}
        if not ids_follow_merges(config["model"]):
            raise ValueError("the tokenizer's ids don't follow its merges")
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.fast = tiktoken.Encoding("ids", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.full.encode(text, add_special_tokens=False).ids


# --- packing ---------------------------------------------------------------------------------


@cache
def fillings(window: int) -> np.ndarray:
    """All ways to fill the window with two or three lengths, in rising order; pairs start with 0."""
    first, second = np.triu_indices(window)
    last = window - first - second
    fits = (last >= second) & (second > 0)
    return np.stack([first[fits], second[fits], last[fits]], axis=1).astype(np.int32)


def repeat_counts(ways: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each way, by non-negative least squares against the histogram of lengths.

    Each step multiplies by the ratio of wanted to reached correlation, which never raises the
    squared error and never changes a sign.
    """
    use = np.full(len(ways), histogram.sum() / max(1, 3 * len(ways)))
    wanted = histogram[ways].sum(axis=1)
    for _ in range(STEPS):
        reached = sum(np.bincount(column, use, len(histogram)) for column in ways.T)
        reached[0] = 0  # stands for no third length
        use *= wanted / np.maximum(reached[ways].sum(axis=1), 1e-12)
    return use


def choose_fillings(histogram: np.ndarray) -> np.ndarray:
    """Sequences filled exactly, as rows of two or three lengths that the histogram (from length 0 to window - 1) holds."""
    window = len(histogram)
    histogram = histogram.astype(np.float64)
    histogram[0] = 0
    ways = fillings(window)
    there = histogram > 0
    there[0] = True
    ways = ways[there[ways].all(axis=1)]
    use = repeat_counts(ways, histogram)
    order = np.argsort(-use, kind="stable")
    left = histogram.astype(np.int64).tolist()
    left[0] = int(histogram.sum())
    taken = np.zeros(len(ways), np.int64)
    for limits in (np.rint(use), np.full(len(ways), left[0])):  # first as solved, then whatever still fits
        for i, (a, b, c), most in zip(order.tolist(), ways[order].tolist(), limits[order].tolist()):
            if most and left[a] and left[b] and left[c]:
                same = 3 if a == c else 2 if a == b or b == c else 1
                n = min(int(most), left[a], left[b], left[c], left[b] // same)
                left[a] -= n
                left[b] -= n
                left[c] -= n
                taken[i] += n
    return np.repeat(ways, taken, axis=0)


def pack_lengths(sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Pack documents of the given sizes; returns document, start, length, sequence and offset of each piece.

    Pieces are in order of sequence and offset. All sequences are full, but for the last few, whose
    lengths are falling powers of two.
    """
    whole, rest = sizes // window, sizes % window
    n_whole = int(whole.sum())
    doc = np.repeat(np.arange(len(sizes)), whole)
    nth = np.arange(n_whole) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [(doc, nth * window, np.full(n_whole, window), np.arange(n_whole), np.zeros(n_whole, np.int64))]

    by_length = np.argsort(rest, kind="stable")
    histogram = np.bincount(rest, minlength=window)
    first = np.cumsum(histogram) - histogram
    filled = choose_fillings(histogram)
    sequence, place = np.nonzero(filled)
    length = filled[sequence, place].astype(np.int64)
    offset = (np.cumsum(filled, axis=1) - filled)[sequence, place].astype(np.int64)
    order = np.argsort(length, kind="stable")
    used = np.bincount(length, minlength=window)
    rank = np.arange(len(order)) - np.repeat(np.cumsum(used) - used, used)
    doc = np.zeros(len(order), np.int64)
    doc[order] = by_length[first[length[order]] + rank]
    pieces.append((doc, whole[doc] * window, length, n_whole + sequence, offset))

    open_ = np.ones(len(sizes), bool)
    open_[doc] = False
    open_[rest == 0] = False
    loose = by_length[open_[by_length]][::-1]
    ends = np.cumsum(rest[loose])
    total = int(ends[-1]) if len(ends) else 0
    tail = [1 << bit for bit in range(window.bit_length(), -1, -1) if total % window >> bit & 1]
    borders = np.concatenate([np.arange(0, total - total % window, window), total - total % window + np.cumsum([0, *tail])])
    cuts = np.unique(np.concatenate([[0], ends, borders]))
    at, length = cuts[:-1], np.diff(cuts)
    owner = np.searchsorted(ends, at, side="right")
    doc = loose[owner]
    sequence = np.searchsorted(borders, at, side="right") - 1
    pieces.append((doc, whole[doc] * window + at - (ends - rest[loose])[owner], length, n_whole + len(filled) + sequence, at - borders[sequence]))
    doc, start, length, sequence, offset = (np.concatenate(column) for column in zip(*pieces))
    order = np.lexsort((offset, sequence))
    return doc[order], start[order], length[order], sequence[order], offset[order]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 1024, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text, end it with ``end_id``, and pack all ids into sequences of ``window`` ids.

    Returns one row per piece of a document: ``key``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (ids of the document), ``sequence_id`` and
    ``offset`` (ids of the sequence before the piece). Each block of documents ends with at most ten shorter
    sequences, whose lengths are powers of two; no other sequence needs padding. Null counts as an empty text, which has only the end
    id. Repeated rows are packed each for itself; further columns are left out. ``window`` is a power of two.
    Only the calling process reads ``tokenizer_file``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[key].dataType.simpleString()
    names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = kept(("byte-level ids", tokenizer.value), lambda: ByteLevelIds(tokenizer.value))
        sequences = TaskContext.get().partitionId() << 40
        keys: list[pa.Array] = []
        ids: list[np.ndarray] = []
        n_ids = 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            owners = pa.concat_arrays(keys)
            sizes = np.array([len(value) for value in ids], np.int64)
            flat = np.concatenate(ids)
            begin = np.cumsum(sizes) - sizes
            keys.clear()
            ids.clear()
            doc, start, length, sequence, offset = pack_lengths(sizes, window)
            ends = np.cumsum(length)
            edges = [0, *(np.searchsorted(ends, np.arange(OUTPUT_IDS, ends[-1], OUTPUT_IDS)) + 1).tolist(), len(doc)]
            for low, high in zip(edges, edges[1:]):
                if low == high:
                    continue
                part = slice(low, high)
                source = (begin[doc[part]] + start[part]).tolist()
                values = [flat[a : a + n].astype("<u4").tobytes() for a, n in zip(source, length[part].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [owners.take(pa.array(doc[part])), pa.array(start[part]), pa.array(length[part]), pa.array(values, pa.binary()),
                     pa.array(sizes[doc[part]]), pa.array(sequences + sequence[part]), pa.array(offset[part])], names)
            sequences += int(sequence[-1]) + 1

        for batch in slices(batches, text):
            keys.append(batch.column(key))
            for value in texts(batch, text):
                ids.append(np.array([*coder.encode(value), end_id], np.uint32))
                n_ids += len(ids[-1])
            if n_ids >= BLOCK_IDS:
                yield from block()
                n_ids = 0
        if ids:
            yield from block()

    return only(docs, key, text).mapInArrow(pack, f"key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
