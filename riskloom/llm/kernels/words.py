"""Word tokenization and shingle hashing for batches of texts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.kernels.arrays import (
    GOLDEN_RATIO,
    balanced_slices,
    segment_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)

SLICE_BYTES = 2 << 20
NOT_LETTERS = r"[^\pL\pM]+"
NOT_LETTERS_OR_DIGITS = r"[^\pL\pM\pN]+"


class TokenizedTexts(NamedTuple):
    """The words of all texts in order, as indices into ``vocabulary``, with per-text word counts."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, hashing each distinct word only once."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.ids
        ]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of whole texts that are small enough to process in one batch."""
    return balanced_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones bounded by the byte size of their ``text`` column."""
    return (batch[part] for batch in batches for part in text_slices(batch["text"]))


def _encode_words(word_lists: pa.ListArray) -> TokenizedTexts:
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    counts = segment_sums(is_word, word_lists.value_lengths().to_numpy())
    return TokenizedTexts(encoded.dictionary, ids[is_word], counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return _encode_words(pc.ascii_split_whitespace(texts))


def split_normalised_words(texts: pa.Array, separator: str) -> TokenizedTexts:
    """Split texts into lowercase words on ASCII whitespace and the ``separator`` regex.

    The regex is the slow step, so it runs only once per distinct whitespace-separated word.
    """
    words = split_words(texts)
    subwords = _encode_words(
        pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), separator)
    )
    n_subwords = subwords.counts[words.ids]
    ids = subwords.ids[
        concat_ranges(segment_offsets(subwords.counts)[words.ids], n_subwords)
    ]
    return TokenizedTexts(
        subwords.vocabulary, ids, segment_sums(n_subwords, words.counts)
    )


def hash_ngrams(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word n-grams and the n-gram count per text."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        combined *= GOLDEN_RATIO
        combined += hashes[shift : shift + len(combined)]
    ngram_counts = np.maximum(counts - width + 1, 0)
    return (
        mix64(combined[concat_ranges(segment_offsets(counts)[:-1], ngram_counts)]),
        ngram_counts,
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`hash_ngrams` to the ASCII-lowercased words of each text.

    A text with at least one but fewer than ``width`` words is padded to a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(np.cumsum(words.counts), padding), 0)
    return hash_ngrams(hashes, words.counts + padding, width)
