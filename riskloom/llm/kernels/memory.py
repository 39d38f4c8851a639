"""Release freed memory to the OS, since Python workers outlive their tasks and may sit idle."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

BatchTransform = Callable[[Iterator], Iterator]


def release_memory() -> None:
    """Release unused memory held by Arrow's memory pool and the glibc allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing(step: BatchTransform) -> BatchTransform:
    """Wrap a batch transform to call :func:`release_memory` after the task's last batch."""

    def wrapper(batches: Iterator) -> Iterator:
        yield from step(batches)
        release_memory()

    return wrapper
