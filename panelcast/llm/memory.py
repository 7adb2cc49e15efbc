"""Python workers that hold little memory between batches of text.

Arrow and the C library keep the memory of a finished batch for the next one. A worker that has
seen long texts so stays large while it waits, and several wait beside each executor's JVM.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from inspect import signature

import pyarrow as pa


def give_back() -> None:
    """Hand memory that nothing uses any more back to the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def lean_batches(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same function for mapInArrow, giving memory back after each batch that it reads."""

    def read(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            yield table
            del table
            give_back()

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(read(tables))
        give_back()

    return run


def lean_groups(work: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """The same function for applyInArrow, giving memory back after each group."""

    def run(*args) -> pa.Table:
        try:
            return work(*args)
        finally:
            give_back()

    # Spark passes the key only to functions that name one more argument
    return {1: lambda a: run(a), 2: lambda a, b: run(a, b), 3: lambda a, b, c: run(a, b, c)}[len(signature(work).parameters)]
