"""A worker gives memory back once it has read its texts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa

from ledgerlens.llm.batches import slices


def _resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


def test_freed_arrays_go_back_to_the_system():
    """The last array lies above the freed ones, so that the C library would keep them."""
    arrays = [np.ones(12_000) for _ in range(3000)]
    last = arrays.pop()
    full = _resident_mb()
    del arrays
    list(slices(iter([pa.record_batch({"text": ["a"]})]), "text"))
    assert full - _resident_mb() > 200 and last[0] == 1
