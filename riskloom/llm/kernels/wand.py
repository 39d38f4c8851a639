"""Threshold retrieval from an inverted index with block-max WAND (Ding and Suel 2011)."""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from riskloom.llm.kernels.arrays import (
    segment_offsets,
    owners,
    concat_ranges,
    find_runs,
    segment_sums,
)

BLOCK_ENTRIES = 8
_BOUNDS_PER_BATCH = 1 << 17
# Bounds and scores are summed in different orders, so a bound may fall short by a rounding error.
_EPSILON = 1e-9


@dataclass(slots=True)
class _PostingCursor:
    """A cursor over one term's posting list."""

    entries: list[int]
    weights: list[float]
    block_maxima: dict[int, float]
    maximum: float
    place: int = 0

    @property
    def entry(self) -> int:
        return self.entries[self.place]


class InvertedIndex:
    """Posting lists by term, with each term's maximum weight overall and per block of entries."""

    def __init__(
        self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> None:
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self._entries = entries[order]
        self._weights = weights[order]
        starts, lengths = find_runs(terms)
        self.terms = terms[starts]
        self._postings = segment_offsets(lengths)
        self._maxima = np.maximum.reduceat(self._weights, starts)
        block_starts = find_runs(terms, self._entries // BLOCK_ENTRIES)[0]
        self._blocks = self._entries[block_starts] // BLOCK_ENTRIES
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)
        self._term_blocks = np.searchsorted(block_starts, self._postings)
        self._opened = {}

    def _cursor(self, term: int) -> _PostingCursor:
        if term not in self._opened:
            postings = slice(*self._postings[term : term + 2])
            blocks = slice(*self._term_blocks[term : term + 2])
            self._opened[term] = (
                self._entries[postings].tolist(),
                self._weights[postings].tolist(),
                dict(
                    zip(
                        self._blocks[blocks].tolist(),
                        self._block_maxima[blocks].tolist(),
                    )
                ),
                float(self._maxima[term]),
            )
        return _PostingCursor(*self._opened[term])

    def _walk(self, terms: list[int], threshold: float) -> Iterator[tuple[int, float]]:
        """Yield ``(entry, score)`` for each entry whose summed term weights reach the threshold."""
        cursors = [self._cursor(term) for term in terms]
        while True:
            cursors.sort(key=lambda cursor: cursor.entry)
            pivot = bisect_left(list(accumulate(c.maximum for c in cursors)), threshold)
            if pivot == len(cursors):
                return
            target = entry = cursors[pivot].entry
            leading, block = [
                c for c in cursors if c.entry <= entry
            ], entry // BLOCK_ENTRIES
            if sum(c.block_maxima.get(block, 0.0) for c in leading) < threshold:
                next_entries = [
                    c.entry for c in cursors[len(leading) : len(leading) + 1]
                ]
                target = min([(block + 1) * BLOCK_ENTRIES, *next_entries])
            elif cursors[0].entry == entry:
                score = sum(c.weights[c.place] for c in leading)
                target = entry + 1
                if score >= threshold:
                    yield entry, score
            for cursor in leading:
                cursor.place = bisect_left(cursor.entries, target, cursor.place)
            cursors = [
                cursor for cursor in cursors if cursor.place < len(cursor.entries)
            ]

    def _promising(
        self, terms: np.ndarray, lengths: np.ndarray, threshold: float
    ) -> Iterator[int]:
        """Yield queries whose upper bound reaches the threshold in a block; others cannot match."""
        n_blocks = int(self._blocks.max(initial=0)) + 1
        offsets = segment_offsets(lengths)
        candidates = np.flatnonzero(
            segment_sums(self._maxima[terms], lengths) >= threshold
        )
        for queries in np.array_split(
            candidates, len(candidates) * n_blocks // _BOUNDS_PER_BATCH + 1
        ):
            query_terms = terms[concat_ranges(offsets[queries], lengths[queries])]
            block_counts = (
                self._term_blocks[query_terms + 1] - self._term_blocks[query_terms]
            )
            rows = concat_ranges(self._term_blocks[query_terms], block_counts)
            flat_idx = (
                np.repeat(owners(lengths[queries]), block_counts) * n_blocks
                + self._blocks[rows]
            )
            upper_bounds = np.bincount(
                flat_idx, self._block_maxima[rows], len(queries) * n_blocks
            )
            yield from queries[
                (upper_bounds.reshape(-1, n_blocks) >= threshold).any(axis=1)
            ]

    def search(
        self, terms: np.ndarray, lengths: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for every entry that reaches the threshold for a query.

        Each query is a segment of ``terms`` containing distinct indices into ``self.terms``.
        """
        offsets = segment_offsets(lengths)
        threshold = threshold - _EPSILON
        for query in self._promising(terms, lengths, threshold):
            query_terms = terms[offsets[query] : offsets[query + 1]].tolist()
            for entry, score in self._walk(query_terms, threshold):
                yield query, entry, score
