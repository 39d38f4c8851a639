"""Compact min-hash windows and the interval join of colliding windows.

A *stretch* is ``span`` consecutive shingles, identified by the position of its first word. All
intervals in this module are inclusive ranges of these positions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import (
    index_of,
    segment_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix64,
    to_lists,
)
from riskloom.llm.kernels.packing import (
    HotKeys,
    pack_entries,
    count_repeated_keys,
    unpack_entries,
)
from riskloom.llm.kernels.words import hash_shingles, iter_text_batches

# A window covers ``n_starts`` consecutive stretches, starting ``lead`` positions before its centre.
WINDOW_LAYOUT = {
    "min_hash": np.uint64,
    "doc_id": np.int64,
    "centre": np.int32,
    "lead": np.uint16,
    "n_starts": np.uint16,
}
COLLISION_LAYOUT = {
    "doc_id": np.int64,
    "source_id": np.int64,
    "shift": np.int32,
    "first": np.int32,
    "last": np.int32,
}
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# Break ties between equal hashes with an invertible permutation of their positions, which keeps
# the Cartesian tree shallow for repetitive text.
_PERMUTATION_MULTIPLIER = np.uint32(0x9E3779B9)
_INVERSE_MULTIPLIER = np.uint32(pow(int(_PERMUTATION_MULTIPLIER), -1, 1 << 32))


@dataclass(frozen=True)
class PassageDedupConfig:
    """Near-duplicate criteria and the number of min-hash collisions required before verification.

    Two passages of ``min_words`` words are near-duplicates if the Jaccard similarity of their
    shingles is at least ``threshold``. With the defaults, 99.6% of the passages exactly at the
    threshold have enough collisions.
    """

    min_words: int = 50
    threshold: float = 0.75
    shingle_words: int = 5
    n_hashes: int = 8
    min_collisions: int = 3

    def __post_init__(self) -> None:
        if not 1 < self.span < 1 << 16 or not 1 <= self.min_collisions <= self.n_hashes:
            raise ValueError(
                "need 2 to 65,535 shingles per passage and 1 to n_hashes collisions"
            )

    @property
    def span(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.min_words - self.shingle_words + 1


def cartesian_nodes(hashes: np.ndarray, counts: np.ndarray, span: int) -> np.ndarray:
    """Find the nodes of each text's Cartesian tree whose subtree covers at least ``span`` tokens.

    Returns four rows: text index, left, centre and right. Every subsequence between left and right
    that contains the centre has the centre's hash as its min-hash. All trees are built together,
    one level per iteration, by splitting each remaining range at its minimum hash.
    """
    tiebreakers = concat_ranges(0, counts).astype(np.uint32) * _PERMUTATION_MULTIPLIER
    ranks = np.append(hashes & ~_LOW_32_MASK | tiebreakers, _LOW_32_MASK)
    offsets = segment_offsets(counts)
    text_idx = np.flatnonzero(counts >= span)
    left = np.zeros_like(text_idx)
    right = counts[text_idx] - 1
    nodes = [np.zeros((4, 0), np.int64)]
    while len(text_idx):
        bounds = np.column_stack([left, right + 1]) + offsets[text_idx, None]
        min_rank = np.minimum.reduceat(ranks, bounds.ravel())[::2]
        centre = (min_rank.astype(np.uint32) * _INVERSE_MULTIPLIER).astype(np.int64)
        nodes.append(np.array([text_idx, left, centre, right]))
        left, right = (
            np.column_stack([left, centre - 1, centre + 1, right]).reshape(-1, 2).T
        )
        covers_span = right - left + 1 >= span
        text_idx = np.repeat(text_idx, 2)[covers_span]
        left = left[covers_span]
        right = right[covers_span]
    return np.concatenate(nodes, axis=1)


def _compute_windows(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> list[np.ndarray]:
    """Compute a batch's ``WINDOW_LAYOUT`` fields for every hash function."""
    tokens, counts = hash_shingles(batch["text"], rule.shingle_words)
    doc_ids = batch["doc_id"].to_numpy()
    offsets = segment_offsets(counts)
    windows_by_hash = []
    for multiplier in mix64(np.arange(1, rule.n_hashes + 1)) | 1:
        hashes = tokens * multiplier
        text_idx, left, centre, right = cartesian_nodes(hashes, counts, rule.span)
        first = np.maximum(left, centre - rule.span + 1)
        last = np.minimum(centre, right - rule.span + 1)
        min_hash = mix64(hashes[offsets[text_idx] + centre])
        windows_by_hash.append(
            (min_hash, doc_ids[text_idx], centre, centre - first, last - first + 1)
        )
    return [np.concatenate(field) for field in zip(*windows_by_hash)]


def count_windows(
    batches: Iterable[pa.RecordBatch], rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the window count and repeated min-hashes for each batch."""
    for batch in iter_text_batches(batches):
        keys = _compute_windows(batch, rule)[0]
        yield pa.record_batch(
            {"n_windows": [len(keys)], "repeats": count_repeated_keys(keys, 1)}
        )


def _offset_intervals_by_group(
    group: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple:
    """Add a per-group offset so that intervals from different groups never overlap."""
    offsets = group.astype(np.int64) << 32
    return offsets, offsets + first, offsets + last


def merge_intervals(group: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple:
    """Merge overlapping or adjacent intervals within each group.

    Returns the earliest input row, first position and last position of each merged interval in
    sorted order, followed by the merged interval index of every input row.
    """
    offsets, low, high = _offset_intervals_by_group(group, first, last)
    order = np.argsort(low, kind="stable")
    running_max = np.maximum.accumulate(high[order])
    is_start = np.ones(len(order), bool)
    is_start[1:] = low[order[1:]] > running_max[:-1] + 1
    rows = order[is_start]
    merged_idx = np.empty_like(order)
    merged_idx[order] = np.cumsum(is_start) - 1
    return (
        rows,
        first[rows],
        running_max[np.roll(is_start, -1)] - offsets[rows],
        merged_idx,
    )


def clip_to_overlaps(
    group: np.ndarray, first: np.ndarray, last: np.ndarray, min_depth: int
) -> tuple:
    """Clip each interval to its outermost positions covered by ``min_depth`` intervals of its group.

    Returns the row indices and clipped bounds, omitting intervals with no such position.
    """
    offsets, low, high = _offset_intervals_by_group(group, first, last)
    starts = np.sort(low)[min_depth - 1 :]
    ends = np.sort(high)[: len(starts)]
    starts, ends = starts[starts <= ends], ends[starts <= ends]
    first_overlap = np.searchsorted(ends, low)
    last_overlap = np.searchsorted(starts, high, "right") - 1
    rows = np.flatnonzero(first_overlap <= last_overlap)
    low = np.maximum(low[rows], starts[first_overlap[rows]])
    high = np.minimum(high[rows], ends[last_overlap[rows]])
    return rows, low - offsets[rows], high - offsets[rows]


@dataclass(frozen=True)
class WindowJoin:
    """Finds candidate duplicate stretches and their sources in three stages."""

    rule: PassageDedupConfig
    n_buckets: int
    hot: HotKeys
    share_entries: int

    def post(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bucket windows by min-hash.

        A hot min-hash is salted across several buckets. Its earliest window in the batch is
        replicated to each of them, with no stretches, so all agree on the earliest in the corpus.
        """
        hot_salt_counts = np.minimum(
            self.hot.counts // self.share_entries + 1, self.n_buckets
        )
        for batch in iter_text_batches(batches):
            key, doc_id, centre, lead, n_starts = _compute_windows(batch, self.rule)
            n_salts = np.append(hot_salt_counts, 1)[index_of(key, self.hot.keys)]
            salted_rows = np.flatnonzero(n_salts > 1)
            salted_rows = salted_rows[
                np.lexsort((centre[salted_rows], doc_id[salted_rows], key[salted_rows]))
            ]
            earliest_rows = salted_rows[run_start_mask(key[salted_rows])]
            replicas = np.repeat(earliest_rows, n_salts[earliest_rows])
            rows = np.concatenate([np.arange(len(key)), replicas])
            doc_salt = mix64(doc_id) % n_salts.astype(np.uint64)
            salt = np.concatenate(
                [doc_salt, concat_ranges(0, n_salts[earliest_rows]).astype(np.uint64)]
            )
            n_starts = np.concatenate([n_starts, np.zeros_like(replicas)])
            fields = key[rows], doc_id[rows], centre[rows], lead[rows], n_starts
            yield pack_entries(WINDOW_LAYOUT, key[rows] + salt, self.n_buckets, *fields)

    def collide(self, bucket: pa.Table) -> pa.Table:
        """Pair each colliding window with the earliest one sharing its min-hash, possibly itself."""
        key, doc_id, centre, lead, n_starts = unpack_entries(WINDOW_LAYOUT, bucket)
        sorted_keys = np.sort(key)
        rows = np.flatnonzero(
            index_of(key, sorted_keys[~run_start_mask(sorted_keys)]) >= 0
        )
        rows = rows[
            np.lexsort((n_starts[rows] == 0, centre[rows], doc_id[rows], key[rows]))
        ]
        starts, lengths = find_runs(key[rows])
        source_rows = np.repeat(rows[starts], lengths)
        has_starts = n_starts[rows] > 0
        rows = rows[has_starts]
        source_rows = source_rows[has_starts]
        first = centre[rows] - lead[rows]
        shift = centre[source_rows] - centre[rows]
        fields = (
            doc_id[rows],
            doc_id[source_rows],
            shift,
            first,
            first + n_starts[rows] - 1,
        )
        return pa.table(
            pack_entries(COLLISION_LAYOUT, mix64(doc_id[rows]), self.n_buckets, *fields)
        )

    def _deep_intervals(
        self, doc_id: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple:
        """Return ``(doc_id, first, last)`` intervals covering all stretches with enough collisions."""
        group = np.cumsum(run_start_mask(doc_id))
        rows, first, last = clip_to_overlaps(
            group, first, last, self.rule.min_collisions
        )
        first_rows, first, last, _ = merge_intervals(group[rows], first, last)
        return doc_id[rows[first_rows]], first, last

    def join_intervals(self, bucket: pa.Table) -> pa.Table:
        """Return one row per document, with its candidates as lists ordered by source.

        A stretch is a candidate if enough of its min-hashes match at roughly the same position in
        one source, or if each matches in some source. Two more interval sets cover the stretches
        with enough min-hashes that repeat anywhere (``shared``) or in earlier texts (``borrowed``).
        """
        fields = unpack_entries(COLLISION_LAYOUT, bucket)
        order = np.lexsort(fields[2::-1])
        doc_id, source_id, shift, first, last = (field[order] for field in fields)
        is_cross_doc = doc_id != source_id
        shared_intervals = self._deep_intervals(doc_id, first, last)
        doc_id, source_id, shift, first, last = (
            field[order[is_cross_doc]] for field in fields
        )
        cross_doc_intervals = self._deep_intervals(doc_id, first, last)

        is_shift_gap = np.diff(shift, prepend=shift[:1]) > self.rule.span
        shift_group = np.cumsum(run_start_mask(doc_id, source_id) | is_shift_gap)
        same_source_hits = clip_to_overlaps(
            shift_group, first, last, self.rule.min_collisions
        )
        any_source_hits = clip_to_overlaps(
            np.cumsum(run_start_mask(doc_id)), first, last, self.rule.n_hashes
        )
        candidate_rows, first, last = (
            np.concatenate(pair) for pair in zip(same_source_hits, any_source_hits)
        )

        alignment = np.cumsum(run_start_mask(doc_id, source_id, shift))
        first_rows, first, last, _ = merge_intervals(
            alignment[candidate_rows], first, last
        )
        doc_id, source_id, shift = (
            field[candidate_rows[first_rows]] for field in (doc_id, source_id, shift)
        )
        columns = {"doc_id": (ids := np.unique(shared_intervals[0]))}
        for names, (interval_doc_ids, *arrays) in (
            (
                ("sources", "shifts", "firsts", "lasts"),
                (doc_id, source_id, shift, first, last),
            ),
            (("shared_firsts", "shared_lasts"), shared_intervals),
            (("borrowed_firsts", "borrowed_lasts"), cross_doc_intervals),
        ):
            lengths = np.bincount(
                np.searchsorted(ids, interval_doc_ids), minlength=len(ids)
            )
            for name, values in zip(names, arrays):
                columns[name] = to_lists(values.astype(np.int64), lengths)
        return pa.table(columns)
