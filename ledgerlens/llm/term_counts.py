"""Counting the terms of many texts at once.

Terms are put into buckets by length. Up to 16 bytes fit one or two 64-bit integers, which a
radix sort brings into order, 16 bits at a time; longer terms are sorted as byte strings. Equal
terms are then neighbours, and the length of each run is its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes behind the last term that may be read, but never count.
PADDING = bytes(16)
#: Longest term held in integers.
SHORT = 16


def find_runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edges = np.diff(inside.astype(np.int8), prepend=np.int8(0), append=np.int8(0))
    starts = np.flatnonzero(edges == 1)
    return starts, np.flatnonzero(edges == -1) - starts


def _by_digits(digits: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several columns, the first one counting most; equal rows keep their order."""
    order = None
    for digit in reversed(digits):
        if order is None:
            order = np.argsort(digit, kind="stable")
        else:
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def _integers(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first eight bytes at each start as integers, with zeros for bytes beyond ``lengths``."""
    window = np.ndarray((len(raw) - 7,), ">u8", raw, strides=(1,))
    unused = np.clip(8 - lengths, 0, 8).astype(np.uint64) * np.uint64(8)
    value = window[starts].astype(np.uint64)
    return np.where(unused < 64, value >> np.minimum(unused, np.uint64(63)) << np.minimum(unused, np.uint64(63)), np.uint64(0))


def _strings(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Terms as byte strings of one width."""
    out = np.zeros((len(starts), width), np.uint8)
    rows = np.repeat(np.arange(len(starts)), lengths)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[rows, at] = raw[starts[rows] + at]
    return out.view(f"S{width}").ravel()


def _buckets(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows by length: in steps of two bytes up to ``SHORT``, then in doubling steps."""
    wide = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    size = np.where(lengths <= SHORT, (lengths + 1) // 2 * 2, 1 << wide)
    for width in np.unique(size).tolist():
        yield width, np.flatnonzero(size == width)


def count_terms(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count equal terms within each group.

    Term ``i`` is the ``lengths[i]`` bytes of ``raw`` from ``starts[i]``; ``raw`` ends with
    ``PADDING`` and has no zero bytes inside terms. ``doc`` never falls from one term to the next.
    Returns for each group and term one of its positions, how often it occurs, and in how many
    documents.
    """
    group = group.astype(np.uint16 if len(group) and group.max() < 1 << 16 else np.int64)
    found = [(np.zeros(0, np.int64),) * 3]
    for width, rows in _buckets(lengths):
        at, size, own = starts[rows], lengths[rows], group[rows]
        if width <= SHORT:
            keys = [_integers(raw, at, size)] + ([_integers(raw, at + 8, size - 8)] if width > 8 else [])
            shifts = [(key, shift) for key in keys for shift in (48, 32, 16, 0)][: width // 2]
            order = _by_digits([own, *((key >> np.uint64(shift)).astype(np.uint16) for key, shift in shifts)])
        else:
            keys = [_strings(raw, at, size, width)]
            order = _by_digits([own, *keys])
        new = np.ones(len(rows), bool)
        new[1:] = own[order][1:] != own[order][:-1]
        for key in keys:
            key = key[order]
            new[1:] |= key[1:] != key[:-1]
        begins = np.flatnonzero(new)
        docs = doc[rows[order]]
        other_doc = new.copy()
        other_doc[1:] |= docs[1:] != docs[:-1]
        found.append((rows[order[begins]], np.diff(begins, append=len(rows)), np.add.reduceat(other_doc, begins, dtype=np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found))


def terms_at(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
    """The terms as an Arrow column."""
    ends = np.cumsum(lengths)
    at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(raw[at])))
