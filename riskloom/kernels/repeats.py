"""Reduce per-task overhead when the same function runs in thousands of short jobs."""

import gc
import pickle
from collections.abc import Callable
from functools import lru_cache

from pyspark import cloudpickle

_MAX_SCANNED_OBJECTS = 20_000


def freeze_imports() -> None:
    """Exclude loaded libraries from the garbage collection a worker runs after every task.

    ``gc.get_objects`` omits frozen objects, so later tasks stay below the threshold and their
    garbage is still collected.
    """
    if len(gc.get_objects()) > _MAX_SCANNED_OBJECTS:
        gc.collect()
        gc.freeze()


class _PrepickledFunction:
    """Wrapper that pickles a function once and deserializes as that function inside a task."""

    def __init__(self, func: Callable):
        self.content = cloudpickle.dumps(func)

    def __reduce__(self):
        return pickle.loads, (self.content,)


@lru_cache(maxsize=8)
def repeated(step: Callable) -> _PrepickledFunction:
    """Wrap ``step`` so that it is pickled only once. The result is callable only inside tasks."""

    def wrapper(*args, **kwargs):
        freeze_imports()
        return step(*args, **kwargs)

    return _PrepickledFunction(wrapper)
