"""Keeping idle Python workers small."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Returns freed memory to the system.  Allocators keep it otherwise, for as long as the process lives."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL("libc.so.6").malloc_trim(0)
    except (AttributeError, OSError):
        pass  # another C library


def releasing(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``run`` for mapInArrow, with its memory released when a task ends.

    Spark keeps Python workers for later tasks.  What they hold meanwhile counts against their executor.
    """

    def tidy(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            release_memory()

    return tidy
