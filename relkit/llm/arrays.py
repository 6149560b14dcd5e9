"""Numpy and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for mapInArrow, which gives freed memory back to the system when its task ends.

    Spark keeps its Python workers for later tasks, and the allocators would keep what a
    task has freed: often 100 MB for each worker, beside which the next stage then runs."""
    def run_and_return(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
            trim(0)

    return run_and_return


def gather_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[s:s+n]`` for every (s, n) without a Python loop."""
    total = int(lengths.sum())
    if total == 0:
        return flat[:0]
    kind = np.int32 if max(total, len(flat)) < 2**31 else np.int64  # places take more room than what they point at
    shift = np.repeat((starts - (np.cumsum(lengths) - lengths)).astype(kind), lengths)
    shift += np.arange(total, dtype=kind)
    return flat[shift]


def slices_by_size(sizes: np.ndarray, limit: int):
    """(first, last) row ranges whose summed size stays near ``limit``; a row
    larger than the limit forms a range of its own."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield start, i
            start, held = i, 0
        held += int(size)
    if start < len(sizes):
        yield start, len(sizes)


def text_sizes(column: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; null counts as 0."""
    import pyarrow.compute as pc
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def binary_array(buffer: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over one buffer; ``offsets`` has one entry more than the column."""
    data = pa.py_buffer(buffer)
    if int(offsets[-1]) < 2**31:
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                     [None, pa.py_buffer(offsets.astype(np.int32)), data])
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), data])
