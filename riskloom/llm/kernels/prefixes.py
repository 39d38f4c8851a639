"""Shingle sets, token document frequencies, and k-wise signatures for prefix filtering."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from riskloom.llm.kernels.arrays import (
    GOLDEN_RATIO,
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
from riskloom.llm.kernels.packing import (
    HotKeys,
    pack_entries,
    count_repeated_keys,
    unpack_entries,
)
from riskloom.llm.kernels.words import hash_shingles, iter_text_batches

POSTING_LAYOUT = {"token": np.uint64, "set_id": np.uint64}
COUNTED_POSTING_LAYOUT = POSTING_LAYOUT | {"frequency": np.int32}
_BATCH_TOKENS = 200_000


def _iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    """Yield each batch with its set ids, set sizes, and the postings of sets new to this task."""
    seen = set()
    for batch in iter_text_batches(batches):
        tokens, counts = hash_shingles(batch["text"], width)
        for text_tokens in np.split(tokens, segment_offsets(counts)[1:-1]):
            text_tokens.sort()
        distinct = run_start_mask(tokens, owners(counts))
        tokens, sizes = tokens[distinct], segment_sums(distinct, counts)
        ids = [
            xxhash.xxh3_64_intdigest(part)
            for part in np.split(tokens, segment_offsets(sizes)[1:-1])
        ]
        is_new = np.zeros(len(ids), bool)
        for row, set_id in enumerate(ids):
            is_new[row] = set_id not in seen
            seen.add(set_id)
        ids = np.array(ids, np.uint64)
        yield batch, ids, sizes, tokens[np.repeat(is_new, sizes)], np.repeat(
            ids, sizes * is_new
        )


def describe_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its shingle set's id and size, and add the batch's repeated tokens."""
    for batch, ids, sizes, tokens, _ in _iter_shingle_sets(batches, width):
        result = batch.drop_columns("text").append_column(
            "set_id", pa.array(ids.view(np.int64))
        )
        result = result.append_column("size", pa.array(sizes))
        yield result.append_column("repeats", count_repeated_keys(tokens, len(batch)))


@dataclass(frozen=True)
class DocumentFrequencyCounter:
    """Computes the document frequencies of each set's tokens in three stages."""

    width: int
    n_buckets: int
    hot: HotKeys

    def post(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bucket postings by token, salting hot tokens with the set id to avoid skew."""
        for _, _, _, tokens, set_ids in _iter_shingle_sets(batches, self.width):
            bucket_keys = np.where(
                index_of(tokens, self.hot.keys) >= 0, tokens + set_ids, tokens
            )
            yield pack_entries(
                POSTING_LAYOUT, bucket_keys, self.n_buckets, tokens, set_ids
            )

    def count(self, bucket: pa.Table) -> pa.Table:
        """Add frequencies to postings, drop tokens found in only one set, and rebucket by set id."""
        tokens, set_ids = unpack_entries(POSTING_LAYOUT, bucket)
        sorted_tokens = np.sort(tokens)
        repeated_tokens = np.concatenate(
            [sorted_tokens[~run_start_mask(sorted_tokens)], self.hot.keys]
        )
        rows = np.flatnonzero(index_of(tokens, repeated_tokens) >= 0)
        rows = rows[np.lexsort((set_ids[rows], tokens[rows]))]
        rows = rows[run_start_mask(tokens[rows], set_ids[rows])]
        tokens, set_ids = tokens[rows], set_ids[rows]
        counts = find_runs(tokens)[1]
        hot_idx = index_of(tokens, self.hot.keys)
        frequency = np.repeat(counts, counts)
        frequency[hot_idx >= 0] = self.hot.counts[hot_idx[hot_idx >= 0]]
        is_shared = frequency > 1
        fields = (
            tokens[is_shared],
            set_ids[is_shared],
            frequency[is_shared].clip(max=np.iinfo(np.int32).max),
        )
        return pa.table(
            pack_entries(
                COUNTED_POSTING_LAYOUT, set_ids[is_shared], self.n_buckets, *fields
            )
        )

    @staticmethod
    def gather(bucket: pa.Table) -> pa.Table:
        """Return one row per set, with its shared tokens sorted by ascending frequency."""
        tokens, set_ids, frequency = unpack_entries(COUNTED_POSTING_LAYOUT, bucket)
        order = np.lexsort((tokens, frequency, set_ids))
        starts, lengths = find_runs(set_ids[order])
        return pa.table(
            {
                "set_id": set_ids[order[starts]].view(np.int64),
                "tokens": to_lists(tokens[order].view(np.int64), lengths),
                "frequencies": to_lists(frequency[order], lengths),
            }
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each set size, ``floor(log2(size))``."""
    return np.frexp(sizes)[1].astype(np.int64) - 1


@dataclass(frozen=True)
class PrefixScheme:
    """Generates signatures so that any two similar sets share one (Wang, Xiao, Qin et al. 2016).

    A token is in class k if its frequency exceeds k - 1 of the ``class_limits``. Each class is
    hashed into groups, and a signature combines k tokens from one group. A set that shares no
    signature with a group of g prefix tokens is missing at least g - k + 1 of them. The prefix is
    therefore extended until the total of missing tokens exceeds what the threshold allows.

    Larger sets use more groups, which keeps the signature count proportional to the set size. Two
    sets are matched using the grouping of the smaller set's size band.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _under_band(self, batch: pa.RecordBatch, bands: np.ndarray) -> pa.RecordBatch:
        (tokens, n_shared), sizes = (
            from_lists(batch["tokens"]),
            batch["size"].to_numpy(),
        )
        tokens = tokens.view(np.uint64)
        set_idx = owners(n_shared)
        classes = 1 + np.searchsorted(
            self.class_limits, from_lists(batch["frequencies"])[0]
        )

        # Cap the group count so that even the smallest set in the band has a long enough prefix.
        slack_per_group = max(sum(range(len(self.class_limits) + 1)), 1)
        n_groups = ((self._least_overlap(1 << bands) - 1) // slack_per_group)[set_idx]
        arity = np.where(n_groups > 0, classes, 1)
        group = np.where(
            arity > 1, tokens % np.maximum(n_groups, 1).astype(np.uint64), 0
        )
        order = np.lexsort((group, classes, set_idx))
        group_sizes = find_runs(group[order], classes[order], set_idx[order])[1]
        rank_in_group = concat_ranges(0, group_sizes)
        inverse_order = np.argsort(order)

        ends_signature = rank_in_group[inverse_order] >= arity - 1
        cum_counts = segment_offsets(ends_signature)
        n_missing = (
            cum_counts[:-1]
            + (sizes - n_shared - cum_counts[segment_offsets(n_shared)[:-1]])[set_idx]
        )
        max_overlap = sizes[set_idx] - n_missing
        in_prefix = ends_signature & (
            max_overlap >= self._least_overlap(sizes)[set_idx]
        )
        # Class 1 signatures are the same in every band, so emit them only for the set's own band.
        last_idx = np.flatnonzero(
            in_prefix & ((classes > 1) | (bands == _size_band(sizes))[set_idx])
        )

        signature = tokens[last_idx] + np.where(
            classes[last_idx] > 1, mix64(bands + 1)[set_idx[last_idx]], 0
        )
        cursor = inverse_order[last_idx]
        for n_selected in range(1, len(self.class_limits) + 1):
            is_partial = arity[last_idx] > n_selected
            n_choices = np.where(is_partial, rank_in_group[cursor], 1)
            cursor = concat_ranges(
                np.where(is_partial, cursor - n_choices, cursor), n_choices
            )
            last_idx, signature, is_partial = (
                np.repeat(x, n_choices) for x in (last_idx, signature, is_partial)
            )
            signature[is_partial] = (
                signature[is_partial] * GOLDEN_RATIO + tokens[order[cursor[is_partial]]]
            )

        numerator, denominator = self.threshold.as_integer_ratio()
        rows = set_idx[last_idx]
        return pa.record_batch(
            {
                "signature": signature.view(np.int64),
                "set_id": batch["set_id"].take(rows),
                "size": sizes[rows],
                "reach": max_overlap[last_idx] * (numerator + denominator) // numerator
                - sizes[rows],
            }
        )

    def signatures(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each set's signatures for every size band that can contain a smaller similar set.

        ``reach`` is the maximum size of a similar set that shares no earlier signature.
        """
        for batch in batches:
            for part in balanced_slices(batch["size"].to_numpy(), _BATCH_TOKENS):
                sizes = batch[part]["size"].to_numpy()
                min_band = _size_band(self._least_overlap(sizes))
                n_bands = _size_band(sizes) - min_band + 1
                yield self._under_band(
                    batch[part].take(owners(n_bands)), concat_ranges(min_band, n_bands)
                )
