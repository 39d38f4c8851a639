"""Verify candidate windows against their source text and remove duplicate passages."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels.arrays import (
    balanced_slices,
    index_of,
    from_lists,
    segment_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix64,
    segment_sums,
    to_lists,
)
from riskloom.llm.kernels.windows import PassageDedupConfig, merge_intervals
from riskloom.llm.kernels.words import SLICE_BYTES, hash_shingles, iter_text_batches

_BYTES_PER_WORD = 6
_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)


def cut_excerpts(
    batches: Iterable[pa.RecordBatch], rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one row per (document, source) pair, with only the shingles its candidates cover.

    ``places`` holds each candidate's start offset within ``excerpt``.
    """
    for batch in iter_text_batches(batches):
        tokens, counts = hash_shingles(batch["text"], rule.shingle_words)
        source_ids, n_candidates = from_lists(batch["sources"])
        shift, first, last = (
            from_lists(batch[name])[0] for name in ("shifts", "firsts", "lasts")
        )
        row_idx = owners(n_candidates)
        # If different texts share an id, a candidate from a longer one may be out of bounds.
        in_bounds = last + rule.span <= counts[row_idx]
        row_idx, source_ids, shift, first, last = (
            x[in_bounds] for x in (row_idx, source_ids, shift, first, last)
        )

        starts, lengths = find_runs(row_idx, source_ids)
        pair_idx = owners(lengths)
        run_starts, low, high, merged_idx = merge_intervals(
            pair_idx, first, last + rule.span - 1
        )
        sizes = high - low + 1
        excerpt = tokens[
            concat_ranges(segment_offsets(counts)[row_idx[run_starts]] + low, sizes)
        ]
        excerpt_sizes = segment_sums(sizes, find_runs(pair_idx[run_starts])[1])
        offsets = (
            segment_offsets(sizes)[merged_idx]
            + first
            - low[merged_idx]
            - segment_offsets(excerpt_sizes)[pair_idx]
        )
        list_columns = {
            "shifts": shift,
            "firsts": first,
            "lasts": last,
            "places": offsets,
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx[starts]),
                "source_id": source_ids[starts],
                "excerpt": to_lists(excerpt.view(np.int64), excerpt_sizes),
                **{
                    name: to_lists(values, lengths)
                    for name, values in list_columns.items()
                },
            }
        )


def _hash_spans(tokens: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Return an order-independent hash of the shingles in each window."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens)])
    return prefix_sums[starts + span] - prefix_sums[starts]


def sliding_distinct_counts(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count distinct tokens in the window of size ``width`` starting at each position."""
    order = np.argsort(tokens, kind="stable")
    prev_pos, next_pos = order[:-1], order[1:]
    is_duplicate = (tokens[prev_pos] == tokens[next_pos]) & (
        next_pos - prev_pos < width
    )
    n_entering = np.bincount(
        np.maximum(next_pos[is_duplicate] - width + 1, 0), minlength=len(tokens)
    )
    n_leaving = np.bincount(prev_pos[is_duplicate] + 1, minlength=len(tokens))
    return width - np.cumsum(n_entering - n_leaving)


def sliding_jaccard(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    """Compute the sliding-window Jaccard similarity of two aligned sequences."""
    union = sliding_distinct_counts(np.column_stack([left, right]).ravel(), 2 * span)[
        ::2
    ]
    return (
        sliding_distinct_counts(left, span)
        + sliding_distinct_counts(right, span)
        - union
    ) / union


def _find_best_matches(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> list[np.ndarray]:
    """Return each candidate window's row, start, digest, and its best match's start and similarity.

    Exact duplicates are searched for anywhere in the source, near-duplicates only at the
    alignments suggested by MinHash.
    """
    sources = batch["text"].dictionary_encode()
    row_to_source = sources.indices.to_numpy()
    source_tokens, counts = hash_shingles(sources.dictionary, rule.shingle_words)
    source_offsets = segment_offsets(counts)
    n_source_windows = np.maximum(counts - rule.span + 1, 0)
    excerpt_tokens, sizes = from_lists(batch["excerpt"])
    shift, n_candidates = from_lists(batch["shifts"])
    first, last, offsets = (
        from_lists(batch[name])[0] for name in ("firsts", "lasts", "places")
    )
    excerpt_tokens = excerpt_tokens.view(np.uint64)
    row_idx = owners(n_candidates)
    n_windows = last - first + 1
    source_idx = row_to_source[row_idx]
    offsets = offsets + segment_offsets(sizes)[row_idx]

    candidate_idx = owners(n_windows)
    window_starts = concat_ranges(offsets, n_windows)
    digest = _hash_spans(excerpt_tokens, window_starts, rule.span)
    source_digest = _hash_spans(
        source_tokens, concat_ranges(source_offsets[:-1], n_source_windows), rule.span
    )
    salt = mix64(np.arange(len(counts)))
    exact_idx = index_of(
        digest + salt[source_idx[candidate_idx]],
        source_digest + np.repeat(salt, n_source_windows),
    )
    match_start = np.append(concat_ranges(0, n_source_windows), -1)[exact_idx]
    similarity = (exact_idx >= 0).astype(float)

    low = np.maximum(first, -shift)
    high = np.minimum(last, n_source_windows[source_idx] - 1 - shift)
    n_compared = np.maximum(high - low + 1, 0) * (
        segment_sums(exact_idx < 0, n_windows) > 0
    )
    n_tokens = np.where(n_compared > 0, n_compared + rule.span - 1, 0)
    left = excerpt_tokens[concat_ranges(offsets + low - first, n_tokens)]
    right = source_tokens[
        concat_ranges(source_offsets[source_idx] + low + shift, n_tokens)
    ]
    jaccard = sliding_jaccard(left, right, rule.span)[
        concat_ranges(segment_offsets(n_tokens)[:-1], n_compared)
    ]
    compared_idx = concat_ranges(
        segment_offsets(n_windows)[:-1] + low - first, n_compared
    )
    is_inexact = exact_idx[compared_idx] < 0
    similarity[compared_idx[is_inexact]] = jaccard[is_inexact]
    match_start[compared_idx[is_inexact]] = concat_ranges(low + shift, n_compared)[
        is_inexact
    ]

    best_idx = np.lexsort((-similarity, window_starts))
    best_idx = best_idx[run_start_mask(window_starts[best_idx])]
    return [
        x[best_idx]
        for x in (
            row_idx[candidate_idx],
            concat_ranges(first, n_windows),
            digest,
            match_start,
            similarity,
        )
    ]


def _iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by source text size plus candidate size, as candidates may be far larger."""
    for batch in batches:
        (first, n_candidates), (last, _) = from_lists(batch["firsts"]), from_lists(
            batch["lasts"]
        )
        n_shingles = segment_sums(last - first + span, n_candidates)
        sizes = (
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_WORD * n_shingles
        )
        yield from (
            batch[row_slice] for row_slice in balanced_slices(sizes, SLICE_BYTES)
        )


def verify(
    batches: Iterable[pa.RecordBatch], rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed ``passages`` and ``unconfirmed`` windows for each (document, source) pair."""
    for batch in _iter_bounded_batches(batches, rule.span):
        row_idx, start, digest, match_start, similarity = _find_best_matches(
            batch, rule
        )
        is_match = similarity >= rule.threshold
        run_starts, first, last, merged_idx = merge_intervals(
            row_idx[is_match], start[is_match], start[is_match]
        )
        min_similarity = np.minimum.reduceat(
            similarity[is_match], find_runs(merged_idx)[0]
        )
        passages = pa.StructArray.from_arrays(
            [
                first,
                last + rule.min_words,
                match_start[is_match][run_starts],
                min_similarity,
            ],
            ["start", "end", "source_start", "similarity"],
        )
        unconfirmed_columns = [start[~is_match], digest[~is_match].view(np.int64)]
        unconfirmed = pa.StructArray.from_arrays(
            unconfirmed_columns, ["start", "digest"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source_id": batch["source_id"],
                "passages": to_lists(
                    passages,
                    np.bincount(row_idx[is_match][run_starts], minlength=len(batch)),
                ),
                "unconfirmed": to_lists(
                    unconfirmed, np.bincount(row_idx[~is_match], minlength=len(batch))
                ),
            }
        )


def remove_word_spans(text: str, spans: Iterable[dict]) -> str:
    """Remove the words in the given spans, along with their trailing whitespace."""
    offsets = [word.start() for word in _WORD_AND_SPACE.finditer(text)] + [len(text)]
    retained_parts, position = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        start, end = (
            offsets[min(span[field], len(offsets) - 1)] for field in ("start", "end")
        )
        retained_parts.append(text[position:start])
        position = max(position, end)
    return "".join([*retained_parts, text[position:]])
