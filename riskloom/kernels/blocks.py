"""Per-partition steps of a boosting pass, implemented over iterators of blocks.

A *block* is one Spark row that stores many training rows of one fit as packed arrays. A negative
weight marks a row held out for early stopping. Blocks are assembled from *fragments*: the binned
rows of one batch for one fit and shard.

Every pass reads every block, so blocks are kept compact. The few distinct (label, weight) pairs are
dictionary-encoded, with each row's code stored in ``kinds``. The row hashes used for subsampling
(``tickets``) are omitted for fits that use all rows for every tree.
"""

import pickle
import struct

import numpy as np
import pyarrow as pa

from riskloom.kernels.gradients import (
    bin_goes_left,
    bin_values,
    compute_derivatives,
    build_leaf_histograms,
    log_loss,
)
from riskloom.kernels.sparse_bins import compress, as_bin_matrix
from riskloom.kernels.trees import to_feature_matrix, lookup_leaf_values, leaf_sums

BLOCK_ROWS = 65_536
CHUNK_BYTES = 64 << 10

_SIZES_FORMAT = "<2q"

_ROW_DTYPES = {"tickets": "u8", "kinds": "u1", "labels": "f8", "weights": "f8"}
_BIN_DTYPES = {"places": "i4", "usual": "u1", "masks": "u1", "bins": "u1"}
_BLOCK_DTYPES = {**_ROW_DTYPES, **_BIN_DTYPES, "margins": "f8"}

BLOCK_SCHEMA = pa.schema(
    [("fit", pa.int32()), *[(name, pa.binary()) for name in _BLOCK_DTYPES]]
)

_FRAGMENT_DTYPES = {"tickets": "u8", "labels": "u1", "weights": "f4", "bins": "u1"}

FRAGMENT_SCHEMA = pa.schema(
    [
        ("fit", pa.int32()),
        ("shard", pa.int32()),
        *[(name, pa.binary()) for name in _FRAGMENT_DTYPES],
    ]
)

# Sentinel leaf index used to report a fit's held-out loss.
HELD_OUT = -1


def as_batch(fit: int, *arrays: np.ndarray) -> pa.RecordBatch:
    """Serialise a block as a single-row batch with ``BLOCK_SCHEMA``."""
    packed = [
        array.astype(dtype).tobytes()
        for array, dtype in zip(arrays, _BLOCK_DTYPES.values())
    ]
    return pa.RecordBatch.from_pylist(
        [dict(zip(BLOCK_SCHEMA.names, (fit, *packed)))], BLOCK_SCHEMA
    )


def from_row(row) -> tuple:
    """Deserialise a ``BLOCK_SCHEMA`` row into its fit index and arrays."""
    return row["fit"], *(
        np.frombuffer(row[name], dtype) for name, dtype in _BLOCK_DTYPES.items()
    )


def _iter_rows(batches):
    for batch in batches:
        for row in range(len(batch)):
            yield from batch.slice(row, 1).to_pylist()


def unpack_blocks(batches):
    """Lazily deserialise blocks from ``BLOCK_SCHEMA`` batches."""
    return map(from_row, _iter_rows(batches))


def in_chunks(blocks):
    """Serialise blocks into a stream of fixed-size chunks that fit in the CPU cache.

    The chunk size matches Spark's I/O buffer. With uneven chunks, tasks often stall on the last.
    """
    remainder = b""
    for *head, bins, margins in blocks:
        pickled = pickle.dumps((head, margins), pickle.HIGHEST_PROTOCOL)
        stream = b"".join(
            [
                remainder,
                struct.pack(_SIZES_FORMAT, len(pickled), len(bins)),
                pickled,
                bins,
            ]
        )
        end = len(stream) - len(stream) % CHUNK_BYTES
        yield from (
            stream[start : start + CHUNK_BYTES] for start in range(0, end, CHUNK_BYTES)
        )
        remainder = stream[end:]
    if remainder:
        yield remainder


def from_chunks(chunks):
    """Deserialise blocks from :func:`in_chunks` output.

    Their bins share a buffer, so finish with each block before reading the next.
    """
    chunks = map(memoryview, chunks)
    buffer = remainder = memoryview(b"")

    def read(size: int) -> memoryview:
        nonlocal buffer, remainder
        if size > len(buffer):
            buffer = memoryview(np.empty(2 * size, np.uint8))
        offset = 0
        while offset < size:
            remainder = remainder or next(chunks)
            part, remainder = remainder[: size - offset], remainder[size - offset :]
            buffer[offset : offset + len(part)] = part
            offset += len(part)
        return buffer[:size]

    while remainder := remainder or next(chunks, None):
        pickle_size, bins_size = struct.unpack(
            _SIZES_FORMAT, read(struct.calcsize(_SIZES_FORMAT))
        )
        head, margins = pickle.loads(read(pickle_size))
        yield *head, np.frombuffer(read(bins_size), np.uint8), margins


def cut_pieces(batches, n_fields: int, layouts, shards: int):
    """Bin rows of ``ticket``, ``label``, ``vector`` and ``weights`` into fragments for each fit.

    Each layout holds a fit's feature indices and their bin edges. A row's shard depends only on
    its hash (``ticket``), so shard assignment is deterministic across task retries.
    """
    for batch in batches:
        hashes, labels = (batch[name].to_numpy() for name in ("ticket", "label"))
        order = np.argsort(hashes % shards, kind="stable")
        columns = to_feature_matrix(batch["vector"], n_fields)
        for fit, weights in enumerate(
            to_feature_matrix(batch["weights"], len(layouts))
        ):
            (feature_indices, edges), rows = layouts[fit], order[weights[order] != 0]
            bins = bin_values(
                (columns[index].take(rows) for index in feature_indices), edges
            )
            arrays = dict(
                zip(_FRAGMENT_DTYPES, (hashes[rows], labels[rows], weights[rows], bins))
            )
            shard_ids, starts = np.unique(hashes[rows] % shards, return_index=True)
            fragments = {"fit": [fit] * len(shard_ids), "shard": shard_ids}
            for name, dtype in _FRAGMENT_DTYPES.items():
                parts = np.split(
                    arrays[name].astype(dtype, copy=False), starts, axis=-1
                )[1:]
                fragments[name] = [part.tobytes() for part in parts]
            yield pa.record_batch(fragments, FRAGMENT_SCHEMA)


def pack(batches, apart, prior_margins, row_fractions):
    """Merge consecutive fragments into blocks, splitting when a key column in ``apart`` changes."""
    pending, n_pending_rows = [], 0

    def concat_column(name: str) -> np.ndarray:
        parts = [
            (np.frombuffer(x[name], _FRAGMENT_DTYPES[name]), len(x["labels"]))
            for x in pending
        ]
        return np.hstack([part.reshape(-1, n_rows) for part, n_rows in parts])

    def build_block() -> pa.RecordBatch:
        fit, (hashes, labels, weights, bins) = pending[0]["fit"], map(
            concat_column, _FRAGMENT_DTYPES
        )
        pairs, codes = np.unique(labels + 1j * weights, return_inverse=True)
        row_data = (
            hashes if row_fractions[fit] < 1 else hashes[:0],
            codes,
            pairs.real,
            pairs.imag,
        )
        return as_batch(
            fit, *row_data, *compress(bins), np.full(n_pending_rows, prior_margins[fit])
        )

    for fragment in _iter_rows(batches):
        n_rows = len(fragment["labels"])
        is_full = n_pending_rows + n_rows > BLOCK_ROWS
        if pending and (
            is_full or any(fragment[name] != pending[0][name] for name in apart)
        ):
            yield build_block()
            pending, n_pending_rows = [], 0
        pending.append(fragment)
        n_pending_rows += n_rows
    if pending:
        yield build_block()


def add_trees(blocks, trees_by_fit):
    """Yield the blocks of the given fits with the new trees' predictions added to their margins."""
    for fit, *arrays, margins in blocks:
        if fit in trees_by_fit:
            bins = as_bin_matrix(len(margins), *arrays[len(_ROW_DTYPES) :])
            yield fit, *arrays, leaf_sums(
                trees_by_fit[fit], bins, bin_goes_left, margins
            )


def _gather(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Take rows by indices known to be valid. Wrap mode is twice as fast as bounds checking."""
    return values.take(rows, axis=-1, mode="wrap")


def _compute_block_sums(request: dict, hashes, codes, labels, weights, *arrays):
    """Yield each requested leaf with its sums. Rows in other leaves only cost a tree traversal."""
    bins = as_bin_matrix(len(codes), *arrays[:-1])
    margins = arrays[-1]
    is_dense = isinstance(bins, np.ndarray)
    recent_trees = request["recent_trees"]

    def get_labels_and_weights(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_codes = _gather(codes, rows).astype(np.intp)
        return _gather(labels, row_codes), _gather(np.abs(weights), row_codes)

    def get_bins_and_margins(rows: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
        if not is_dense:
            return None, leaf_sums(recent_trees, bins, bin_goes_left, margins)[rows]
        row_bins = _gather(bins, rows)
        return row_bins, leaf_sums(
            recent_trees, row_bins, bin_goes_left, _gather(margins, rows)
        )

    tree, leaves = request["tree"], request["leaves"]
    is_held_out = np.zeros(len(codes), bool)
    for code in np.flatnonzero(weights < 0).tolist():
        is_held_out |= codes == code
    if len(tree) == 1 and len(held_out := np.flatnonzero(is_held_out)):
        yield HELD_OUT, log_loss(
            get_bins_and_margins(held_out)[1], *get_labels_and_weights(held_out)
        )

    slot_by_node = np.full(len(tree), -1, np.min_scalar_type(-len(tree)))
    slot_by_node[leaves] = range(len(leaves))
    slots = lookup_leaf_values(tree, bins, bin_goes_left, slot_by_node)
    is_selected = ~is_held_out & (slots >= 0)
    if len(hashes):
        is_selected &= hashes * np.uint64(request["shuffler"]) <= np.uint64(
            request["last_ticket"]
        )
    rows = np.flatnonzero(is_selected)
    row_bins, row_margins = get_bins_and_margins(rows)
    derivatives = compute_derivatives(row_margins, *get_labels_and_weights(rows))
    hist_args = (
        _gather(slots, rows).astype(np.intp),
        derivatives,
        len(leaves),
        request["widths"],
    )
    if is_dense:
        histograms = build_leaf_histograms(
            [row_bins[i] for i in request["fields"]], *hist_args
        )
    else:
        histograms = bins.histograms(request["fields"], rows, *hist_args)
    yield from zip(leaves, histograms)


def sum_blocks(blocks, requests) -> dict:
    """Aggregate the requested histograms over a partition's blocks, keyed by (fit, leaf)."""
    sums = {}
    for fit, *arrays in blocks:
        if fit in requests:
            for leaf, block_sums in _compute_block_sums(requests[fit], *arrays):
                sums[fit, leaf] = sums.get((fit, leaf), 0) + block_sums
    return sums
