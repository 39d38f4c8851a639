"""Benchmark contamination detection: retrieve and verify candidate items for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import (
    index_of,
    segment_offsets,
    owners,
    concat_ranges,
    find_runs,
    to_lists,
)
from riskloom.llm.kernels.wand import InvertedIndex
from riskloom.llm.kernels.words import (
    NOT_LETTERS_OR_DIGITS,
    hash_ngrams,
    split_normalised_words,
)

LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for retrieving benchmark items and deciding whether they have leaked.

    Terms are n-grams of ``term_words`` words. Questions and answers are indexed separately, in
    entries of at most ``entry_terms`` terms. Each entry's retrieval threshold is the minimum BM25
    score a leak could have for it, so retrieval has no false negatives.

    A word in an item is matched if it is part of an n-gram of ``match_words`` words that also
    occurs in the text. The item has leaked if at least ``min_overlap`` of its question or answer
    is matched, and the matches cover at least ``min_matched`` words in total or the whole item.
    """

    min_overlap: float = 0.5
    min_matched: int = 10
    match_words: int = 4
    term_words: int = 2
    entry_terms: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.term_words <= self.match_words:
            raise ValueError("a term needs 1 to match_words words")

    def analyse(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, term hashes and the n-gram hashes used for matching."""
        words = split_normalised_words(texts, NOT_LETTERS_OR_DIGITS)
        columns = [words.counts]
        for width in (self.term_words, self.match_words):
            hashes, counts = hash_ngrams(words.hashes(), words.counts, width)
            columns.append(to_lists(hashes.view(np.int64), counts))
        return pa.StructArray.from_arrays(columns, ["n_words", "terms", "grams"])


def _shortest_span(positions: np.ndarray, ngram_ids: np.ndarray) -> tuple[int, int]:
    """Return the first and last position of the shortest span covering every distinct n-gram.

    ``positions`` must be in ascending order.
    """
    last_seen = {}
    n_distinct = len(np.unique(ngram_ids))
    spans = []
    for position, ngram_id in zip(positions.tolist(), ngram_ids.tolist()):
        last_seen.pop(ngram_id, None)
        last_seen[ngram_id] = position
        if len(last_seen) == n_distinct:
            spans.append((next(iter(last_seen.values())), position))
    return min(spans, key=lambda span: span[1] - span[0])


@dataclass(frozen=True)
class BenchmarkShard:
    """A shard of benchmark ``items`` with its inverted index and each entry's item and threshold.

    Index weights are divided by their entry's threshold, so the retrieval cutoff is always 1.
    """

    rule: ContaminationConfig
    items: pa.Table
    index: InvertedIndex
    item_of_entry: np.ndarray
    thresholds: np.ndarray

    def _retrieve(
        self, hashes: np.ndarray, n_words: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return candidate leaks as (text index, item index) pairs.

        Only terms inside an n-gram shared with an item can be part of a match, so only those are
        queried.
        """
        rule = self.rule
        n_terms = max(len(self.index.terms), 1)
        ngrams, counts = hash_ngrams(hashes, n_words, rule.match_words)
        item_ngrams = self.items["grams"].combine_chunks().flatten()
        hits = np.flatnonzero(index_of(ngrams.view(np.int64), item_ngrams) >= 0)
        text_idx, widths = owners(counts)[hits], np.full(len(hits), rule.match_words)
        hit_starts = (
            hits
            - segment_offsets(counts)[text_idx]
            + segment_offsets(n_words)[text_idx]
        )
        terms, terms_per_hit = hash_ngrams(
            hashes[concat_ranges(hit_starts, widths)], widths, rule.term_words
        )
        keys = np.repeat(text_idx, terms_per_hit) * n_terms + index_of(
            terms, self.index.terms
        )
        text_idx, query_terms = np.divmod(np.unique(keys), n_terms)
        starts, lengths = find_runs(text_idx)
        results = self.index.search(query_terms, lengths, 1.0)
        return sorted(
            {
                (text_idx[starts[query]], self.item_of_entry[e])
                for query, e, _ in results
            }
        )

    def _score(self, hashes: np.ndarray, item_idx: int, item_terms: list[int]) -> float:
        """Return the text's highest normalised BM25 score among the item's retrieved entries."""
        text_terms, _ = hash_ngrams(
            hashes, np.array([len(hashes)]), self.rule.term_words
        )
        shared_terms = np.intersect1d(
            text_terms, np.array(item_terms, np.int64).view(np.uint64)
        )
        query_terms = np.searchsorted(self.index.terms, shared_terms)
        results = self.index.search(query_terms, np.array([len(query_terms)]), 1.0)
        return max(
            s * self.thresholds[e]
            for _, e, s in results
            if self.item_of_entry[e] == item_idx
        )

    def _verify(self, hashes: np.ndarray, item_idx: int) -> dict | None:
        rule = self.rule
        item = self.items.slice(item_idx, 1).to_pylist()[0]
        text_ngrams, _ = hash_ngrams(hashes, np.array([len(hashes)]), rule.match_words)
        item_ngrams = np.array(item["grams"]).view(np.uint64)
        matched = np.zeros(item["n_words"], bool)
        ngram_ids = index_of(text_ngrams, item_ngrams)
        text_positions = np.flatnonzero(ngram_ids >= 0)
        item_positions = np.flatnonzero(
            index_of(item_ngrams, text_ngrams[text_positions]) >= 0
        )
        matched[item_positions[:, None] + np.arange(rule.match_words)] = True
        parts = np.split(matched, [item["n_question_words"]])
        question_overlap, answer_overlap = (
            part.mean() if len(part) else None for part in parts
        )
        has_enough_words = matched.sum() >= max(min(rule.min_matched, len(matched)), 1)
        if (
            not has_enough_words
            or max(question_overlap or 0, answer_overlap or 0) < rule.min_overlap
        ):
            return None
        first, last = _shortest_span(text_positions, ngram_ids[text_positions])
        return {
            "item_id": item["item_id"],
            "score": round(self._score(hashes, item_idx, item["terms"]), 9),
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
            "start_word": first,
            "end_word": last + rule.match_words,
        }

    def find_leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return, per text, a ``LEAK_TYPE`` record for each of this shard's items found in it."""
        words = split_normalised_words(texts, NOT_LETTERS_OR_DIGITS)
        hashes = words.hashes()
        offsets = segment_offsets(words.counts)
        leaks = [[] for _ in words.counts]
        for text_idx, item_idx in self._retrieve(hashes, words.counts):
            if leak := self._verify(
                hashes[offsets[text_idx] : offsets[text_idx + 1]], item_idx
            ):
                leaks[text_idx].append(leak)
        return pa.array(leaks, pa.list_(LEAK_TYPE))
