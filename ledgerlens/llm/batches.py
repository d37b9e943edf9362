"""Helpers for functions that Spark runs on Arrow batches of documents."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text handled at once inside a task, in bytes; arrays made from it take a small multiple.
SLICE_BYTES = 2 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
LOWER_ASCII = _FOLD.tobytes()


_kept: dict[tuple, object] = {}
_user: int | None = None


def _task() -> int | None:
    context = TaskContext.get()
    return context.taskAttemptId() if context else None


def kept[T](key: tuple, build: Callable[[], T]) -> T:
    """What ``build`` gives, kept in this worker for further tasks of the same step.

    A worker serves many steps. It drops tables and caches once a task reads texts (see ``slices``) that
    hasn't asked for them, or asks for others.
    """
    global _user
    _user = _task()
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def release_memory() -> None:
    """Give freed memory back to the system.

    The C library keeps what large arrays leave behind, so that a worker which idles, or serves another
    step, would hold the most that any step has needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of ``column`` in each part come to about ``size`` bytes.

    A text is never cut: a longer one gets a part of its own.
    """
    if _user != _task():
        _kept.clear()
    release_memory()  # a worker may have served other steps before
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).to_pandas().str.len().fillna(0).to_numpy(np.int64)
        part = np.cumsum(lengths) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)
    release_memory()  # it may idle from now on


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def only(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and nothing else, so that further columns never reach Python."""
    return docs.select(*(F.col(f"`{name}`") for name in columns))


def ragged(arrays: list, kind: pa.DataType) -> pa.ListArray:
    """One list value per element of ``arrays``."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate([np.asarray(a, kind.to_pandas_dtype()) for a in arrays]) if arrays else np.zeros(0, kind.to_pandas_dtype())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def filled(part: np.ndarray, always: int | None = None) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The hash ranges that occur in the sorted ``part``, with the slice of each; ``always`` is listed in any case.

    Rows are made for these only. However many ranges a large corpus has, there are never more rows than hashes.
    """
    used = np.unique(part if always is None else np.append(part, always))
    return used, list(zip(np.searchsorted(part, used).tolist(), np.searchsorted(part, used, "right").tolist()))


# --- words as 64-bit hashes -------------------------------------------------------------------

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
#: Up to so many bytes, a polynomial modulo 2**64 tells words apart. Of longer ones it can't: whatever its
#: base, it gives the same value for a Thue-Morse word of 1024 letters and for the one with both letters swapped.
_PLAIN_BYTES = 64
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; kept for the next call unless there are unusually many."""
    usual = SLICE_BYTES + (1 << 16)
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, usual), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= usual:
            _powers[base] = known
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, one text after the other, and each text's word count."""
    return hash_and_sort_words(values)[:2]


def hash_and_sort_words(values: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``hash_words``, and the sort of each word, 0 to 31: by its last byte and whether all are ASCII.

    Words are runs without ASCII white space; A-Z count as lower case. A word's
    hash is a polynomial in its bytes, taken from running sums over the whole slice. Long
    words and those with a zero byte, which adds nothing to a sum, get a digest instead.
    """
    encoded = [value.encode() for value in values]
    raw = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_FOLD[raw].astype(np.uint64) * powers(_BASE, len(raw)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(_UNBASE, len(raw))[starts] if len(starts) else np.zeros(0, np.uint64)
    borders = np.cumsum([0, *(len(value) + 1 for value in encoded)])
    wide = np.zeros(len(raw) + 1, np.int64)
    np.cumsum(raw > 127, out=wide[1:])
    sorts = (_FOLD[raw[ends - 1]] & 15) + 16 * (wide[ends] > wide[starts])
    hashes = mixed(hashes + (ends - starts).astype(np.uint64))
    unusual = ends - starts > _PLAIN_BYTES
    unusual[np.searchsorted(starts, np.flatnonzero(raw == 0), "right") - 1] = True
    for i in np.flatnonzero(unusual).tolist():
        hashes[i] = int.from_bytes(blake2b(_FOLD[raw[starts[i] : ends[i]]].tobytes(), digest_size=8).digest())
    return hashes, np.diff(np.searchsorted(starts, borders)), sorts.astype(np.uint64)
