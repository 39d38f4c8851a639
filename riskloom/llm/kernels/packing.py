"""Pack many small entries into each shuffle row, and detect hot keys that would skew a bucket."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import from_binary, find_runs, to_binary, to_lists

Layout = Mapping[str, type]


class HotKeys(NamedTuple):
    """Frequent keys, each with a lower bound on its number of entries."""

    keys: np.ndarray
    counts: np.ndarray


def pack_entries(
    layout: Layout, hashes: np.ndarray, n_buckets: int, *fields: np.ndarray
) -> pa.RecordBatch:
    """Partition entries by ``hashes`` and pack their fields into one row per non-empty bucket."""
    buckets = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts, lengths = find_runs(buckets[order])
    columns = {
        name: to_binary(values.astype(dtype, copy=False)[order], lengths)
        for (name, dtype), values in zip(layout.items(), fields, strict=True)
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), **columns}
    )


def unpack_entries(layout: Layout, packed: pa.Table) -> list[np.ndarray]:
    """Unpack the entries of all packed rows into one array per field."""
    return [
        from_binary(packed[name].combine_chunks())[0].view(dtype)
        for name, dtype in layout.items()
    ]


def count_repeated_keys(keys: np.ndarray, n_rows: int) -> pa.ListArray:
    """Return ``n_rows`` lists, with duplicate keys and counts in the first and the rest empty."""
    keys = np.sort(keys).view(np.int64)
    starts, counts = find_runs(keys)
    duplicates = pa.StructArray.from_arrays(
        [keys[starts], counts], ["key", "n"]
    ).filter(counts > 1)
    return to_lists(duplicates, np.where(np.arange(n_rows) == 0, len(duplicates), 0))
