"""Compute exact bin edges from value counts, serialised as one row per feature and slice.

A *slice* is a range of one feature's values, and a *binning* is a row subset with its own edges.
"""

import numpy as np
import pyarrow as pa

from riskloom.kernels.trees import to_feature_matrix

VALUE_COUNTS_SCHEMA = "field bigint, slice bigint, distinct binary, counts binary"
MERGED_VALUE_COUNTS_SCHEMA = (
    f"{VALUE_COUNTS_SCHEMA}, n_rows array<bigint>, n_kinds array<bigint>"
)


def _serialize_counts(
    field: int, slice_id: int, values: np.ndarray, counts: np.ndarray
) -> dict:
    return {
        "field": field,
        "slice": slice_id,
        "distinct": values.tobytes(),
        "counts": counts.tobytes(),
    }


def _deserialize_counts(row: dict, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(row["distinct"])
    return values, np.frombuffer(row["counts"], dtype).reshape(-1, len(values))


def _weighted_value_counts(
    values: np.ndarray, weights, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their total weight in each binning."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.intp)
    order = distinct.argsort()
    return distinct[order], np.array(
        [np.bincount(codes, w)[order] for w in weights], dtype
    )


def tally(batches, bounds):
    """Count distinct values in batches with a ``vector`` column followed by one flag per binning.

    ``bounds`` holds, for each feature, the lower bound of every slice after the first.
    """
    for batch in batches:
        flags = np.array([x.to_numpy(zero_copy_only=False) for x in batch.columns[1:]])
        rows = []
        for field, values in enumerate(to_feature_matrix(batch["vector"], len(bounds))):
            valid = np.flatnonzero(~np.isnan(values))
            # Adding 0.0 normalises -0.0 to 0.0.
            values, counts = _weighted_value_counts(
                values[valid] + 0.0, flags.take(valid, axis=1), np.int32
            )
            offsets = [0, *values.searchsorted(bounds[field]), len(values)]
            for slice_id, (low, high) in enumerate(zip(offsets, offsets[1:])):
                if low < high:
                    rows.append(
                        _serialize_counts(
                            field, slice_id, values[low:high], counts[:, low:high]
                        )
                    )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def merge_tallies(partial_counts: pa.Table) -> pa.Table:
    """Merge a slice's partial value counts into one ``MERGED_VALUE_COUNTS_SCHEMA`` row."""
    rows = partial_counts.to_pylist()
    values, counts = map(
        np.hstack, zip(*[_deserialize_counts(row, np.int32) for row in rows])
    )
    values, counts = _weighted_value_counts(values, counts, np.int64)
    merged = _serialize_counts(rows[0]["field"], rows[0]["slice"], values, counts)
    sizes = {"n_rows": counts.sum(axis=1), "n_kinds": (counts > 0).sum(axis=1)}
    return pa.Table.from_pylist([merged | sizes])


def choose_edges(batches, n_bins):
    """Yield the bin edges in each merged slice, using the sizes of all its feature's ``slices``."""
    n_bins = np.array(n_bins)[:, None]
    for row in (
        batch.slice(n, 1).to_pylist()[0] for batch in batches for n in range(len(batch))
    ):
        (values, counts), slices = _deserialize_counts(row, np.int64), row["slices"]
        offset = sum(
            np.array(x["n_rows"]) * (x["slice"] < row["slice"]) for x in slices
        )[:, None]
        total, n_distinct = (
            sum(np.array(x[n]) for x in slices)[:, None] for n in ("n_rows", "n_kinds")
        )
        cum_counts = offset + counts.cumsum(axis=1)
        is_edge = (n_distinct <= n_bins) | (
            cum_counts * n_bins % np.maximum(total, 1) < counts * n_bins
        )
        binning, indices = np.nonzero((counts > 0) & (cum_counts < total) & is_edge)
        field = np.full(len(indices), row["field"])
        yield pa.record_batch(
            {"binning": binning, "field": field, "value": values[indices]}
        )
