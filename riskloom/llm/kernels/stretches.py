"""Fallback search of all earlier texts for stretches whose initial candidates failed verification.

A *region* is a run of a text's stretches that share enough min-hashes to be a duplicate or a source.
A *piece* is a run of stretches not yet matched to a source. Both store their shingles in ``tokens``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.kernels.arrays import (
    balanced_slices,
    from_lists,
    segment_offsets,
    owners,
    concat_ranges,
    find_runs,
    to_lists,
)
from riskloom.llm.kernels.passages import sliding_distinct_counts, sliding_jaccard
from riskloom.llm.kernels.windows import PassageDedupConfig, merge_intervals
from riskloom.llm.kernels.words import hash_shingles, iter_text_batches

Batches = Iterable[pa.RecordBatch]

_BATCH_TOKENS = 1 << 18
_EPSILON = 1e-9


def _iter_bounded_batches(
    batches: Batches, token_limit: int = _BATCH_TOKENS
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["tokens"].value_lengths().to_numpy()
        yield from (batch[part] for part in balanced_slices(sizes, token_limit))


def cut_regions(batches: Batches, rule: PassageDedupConfig) -> Iterator[pa.RecordBatch]:
    """Emit one row per region, with the ``starts`` of stretches that may have an earlier source.

    For each shingle, ``leanest`` is the minimum distinct shingle count of any stretch containing
    it, and ``widths`` is the distinct shingle count of the stretch starting at it.
    """
    span = rule.span
    for batch in iter_text_batches(batches):
        tokens, counts = hash_shingles(batch["text"], rule.shingle_words)
        offsets, intervals = segment_offsets(counts), []
        for kind in ("shared", "borrowed"):
            first, n_intervals = from_lists(batch[f"{kind}_firsts"])
            row = owners(n_intervals)
            # If different texts share an id, an interval may belong to a longer one, so clip it.
            last = np.minimum(from_lists(batch[f"{kind}_lasts"])[0], counts[row] - span)
            intervals.append([x[first <= last] for x in (row, first, last - first + 1)])
        (row, first, n_starts), (query_row, query_first, n_queries) = intervals
        if not len(row):
            continue
        sizes = n_starts + span - 1
        region_offsets = offsets[row] + first
        tokens = tokens[concat_ranges(region_offsets, sizes)]
        is_start = concat_ranges(0, sizes) < np.repeat(n_starts, sizes)
        n_distinct = np.where(
            is_start, sliding_distinct_counts(tokens, span), span
        ).astype(np.int32)
        padded = np.pad(n_distinct, (span - 1, 0), constant_values=span)
        region = (
            np.searchsorted(
                region_offsets,
                concat_ranges(offsets[query_row] + query_first, n_queries),
                "right",
            )
            - 1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "first": first,
                "tokens": to_lists(tokens.view(np.int64), sizes),
                "leanest": to_lists(
                    sliding_window_view(padded, span).min(axis=1), sizes
                ),
                "widths": to_lists(n_distinct, sizes),
                "starts": to_lists(
                    concat_ranges(query_first, n_queries),
                    np.bincount(region, minlength=len(row)),
                ),
            }
        )


def cut_pieces(batches: Batches, rule: PassageDedupConfig) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive ``starts`` in each region."""
    for batch in _iter_bounded_batches(batches):
        (tokens, sizes), (start, n_starts) = (
            from_lists(batch[x]) for x in ("tokens", "starts")
        )
        run_starts, first, last, _ = merge_intervals(owners(n_starts), start, start)
        row = owners(n_starts)[run_starts]
        lengths = last - first + rule.span
        piece_offsets = (
            segment_offsets(sizes)[row] + first - batch["first"].to_numpy()[row]
        )
        piece_tokens = to_lists(tokens[concat_ranges(piece_offsets, lengths)], lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "first": first,
                "tokens": piece_tokens,
            }
        )


def _select_prefix_shingles(
    starts: np.ndarray,
    rank: np.ndarray,
    min_source_size: np.ndarray,
    rule: PassageDedupConfig,
):
    """Select the shingles that can be the rarest one a stretch shares with a source.

    Returns three rows: stretch start, token index and maximum source size. A source missing all
    rarer shingles can share only the remaining ones, which bounds its distinct shingle count.
    """
    token_idx = starts[:, None] + np.arange(rule.span)
    token_idx = np.take_along_axis(
        token_idx, np.argsort(rank[token_idx], axis=1, kind="stable"), axis=1
    )
    n_rarer = np.cumsum(np.diff(rank[token_idx], axis=1, prepend=-1) > 0, axis=1) - 1
    size = n_rarer[:, -1:] + 1
    max_source_size = ((size - n_rarer) / rule.threshold - n_rarer + _EPSILON).astype(
        np.int64
    )
    in_prefix = max_source_size >= np.maximum(
        min_source_size[token_idx], size - n_rarer
    )
    return np.array(
        [
            starts[in_prefix.nonzero()[0]],
            token_idx[in_prefix],
            max_source_size[in_prefix],
        ]
    )


def choose_probes(
    batches: Batches, rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Add ``probes`` to each piece. Any source of a stretch must contain one of these shingles.

    ``known`` lists the piece's shingles that occur in an earlier document. A stretch with too few
    of them has no source, so it gets no probe and is excluded from ``starts``. A probe's ``limits``
    give the maximum source size (``widest``) for each of its stretches, which starts ``lead``
    shingles before the probe.
    """
    token_limit = _BATCH_TOKENS // rule.span
    for batch in _iter_bounded_batches(batches, token_limit):
        (tokens, sizes), known = from_lists(batch["tokens"]), batch["known"]
        index, *stats = (field.to_numpy() for field in known.flatten().flatten())
        offsets, row = segment_offsets(sizes)[:-1], owners(sizes)
        position = concat_ranges(batch["first"].to_numpy(), sizes)
        known_idx = np.repeat(offsets, known.value_lengths().to_numpy()) + index
        frequency, min_source_size = np.zeros_like(tokens), np.full_like(
            tokens, np.iinfo(np.int64).max
        )
        frequency[known_idx], min_source_size[known_idx] = stats
        rank = frequency * len(tokens) + np.unique(tokens, return_inverse=True)[1]

        all_starts = concat_ranges(offsets, sizes - rule.span + 1)
        chunks = np.array_split(all_starts, len(all_starts) // token_limit + 1)
        prefixes = np.concatenate(
            [
                _select_prefix_shingles(chunk, rank, min_source_size, rule)
                for chunk in chunks
            ],
            axis=1,
        )
        starts, token_idx, max_source_size = prefixes[
            :, np.argsort(prefixes[1], kind="stable")
        ]
        run_starts, lengths = find_runs(token_idx)
        limits = pa.StructArray.from_arrays(
            [token_idx - starts, max_source_size], ["lead", "widest"]
        )
        token_idx, candidate_starts = token_idx[run_starts], np.unique(starts)
        fields = {
            "token": tokens[token_idx],
            "position": position[token_idx],
            "low": position[starts[run_starts]],
            "high": position[starts[run_starts + lengths - 1]],
            "widest": np.maximum.reduceat(max_source_size, run_starts),
            "n_holders": frequency[token_idx],
            "limits": to_lists(limits, lengths),
        }
        probes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        n_starts, n_probes = (
            np.bincount(row[x], minlength=len(batch))
            for x in (candidate_starts, token_idx)
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name] for name in ("piece", "doc_id", "first", "tokens")
                },
                "starts": to_lists(position[candidate_starts], n_starts),
                "probes": to_lists(probes, n_probes),
            }
        ).filter(n_probes > 0)


def compare_aligned(
    batches: Batches, rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per position in ``starts`` where ``tokens`` and ``theirs`` are near-duplicates.

    Both sequences start at stretch ``low`` and have the same length.
    """
    for batch in _iter_bounded_batches(batches):
        (tokens, sizes), (start, n_starts) = (
            from_lists(batch[x]) for x in ("tokens", "starts")
        )
        row, source_tokens = owners(n_starts), from_lists(batch["theirs"])[0]
        similarity = sliding_jaccard(tokens, source_tokens, rule.span)
        similarity = similarity[
            segment_offsets(sizes)[row] + start - batch["low"].to_numpy()[row]
        ]
        row, start, similarity = (
            x[similarity >= rule.threshold] for x in (row, start, similarity)
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row)
                    for name in ("piece", "doc_id", "source_id")
                },
                "start": start,
                "source_start": start + batch["shift"].to_numpy()[row],
                "similarity": similarity,
            }
        )
