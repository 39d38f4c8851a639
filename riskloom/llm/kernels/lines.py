"""Language-agnostic line feature extraction for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels.arrays import (
    from_binary,
    segment_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    mix64,
    segment_sums,
    to_lists,
)
from riskloom.llm.kernels.words import hash_ngrams, split_words

# UTF-8 byte categories. Unlisted bytes count as symbols.
_BYTE_KINDS = {
    "symbol": b"",
    "lower": bytes(range(ord("a"), ord("z") + 1)),
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t\v\f\r",
    "punctuation": b".,;:?'\"()-",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
}
_KIND_OF_BYTE = np.zeros(256, np.uint8)
for _kind, _members in enumerate(_BYTE_KINDS.values()):
    _KIND_OF_BYTE[list(_members)] = _kind
# Smooth ratios with this word pseudocount, since short lines give noisy estimates.
_PRIOR_WORDS = 3


class LineFeatures(NamedTuple):
    """Non-blank line counts per text, with each line's number, length and feature vector."""

    counts: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    measures: np.ndarray


def _is_duplicate_in_scope(values: np.ndarray, scopes: np.ndarray) -> np.ndarray:
    """Flag values that have already occurred in the same scope."""
    keys = pa.array(values.astype(np.uint64) + mix64(scopes))
    return ~run_start_mask(
        np.maximum.accumulate(keys.dictionary_encode().indices.to_numpy())
    )


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute character, word and repetition features per line."""
    raw_lines = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(raw_lines.flatten())
    n_raw = raw_lines.value_lengths().to_numpy()
    non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(non_blank)
    counts = segment_sums(non_blank, n_raw)

    data, sizes = from_binary(lines)
    bin_ids = owners(sizes) * len(_BYTE_KINDS) + _KIND_OF_BYTE[data]
    byte_counts = np.bincount(bin_ids, minlength=len(lines) * len(_BYTE_KINDS))
    char_counts = byte_counts.reshape(-1, len(_BYTE_KINDS))[:, :-1]
    lengths = char_counts.sum(axis=1)
    offsets = segment_offsets(sizes)

    vocabulary, word_ids, n_words = split_words(lines)
    word_to_line = owners(n_words)
    line_to_text = owners(counts)
    bigrams, n_bigrams = hash_ngrams(word_ids.astype(np.uint64), n_words, 2)
    word_counts = [
        segment_sums(pc.utf8_length(vocabulary).to_numpy()[word_ids] <= 3, n_words),
        segment_sums(~run_start_mask(word_ids, word_to_line), n_words),
        segment_sums(_is_duplicate_in_scope(word_ids, word_to_line), n_words),
        segment_sums(
            _is_duplicate_in_scope(bigrams, np.repeat(line_to_text, n_bigrams)),
            n_bigrams,
        ),
    ]
    ratios = np.column_stack(
        [
            np.sqrt(char_counts / lengths[:, None]),
            *(count / n_words for count in word_counts),
        ]
    )
    shrinkage_factor = n_words / (n_words + _PRIOR_WORDS)
    features = [
        ratios * shrinkage_factor[:, None],
        shrinkage_factor,
        np.log(lengths),
        np.log(lengths / n_words),
        np.isin(data[offsets[:-1]], list(_BYTE_KINDS["lower"])),
        np.isin(data[offsets[1:] - 1], list(b".?!\"'")),
        _is_duplicate_in_scope(
            lines.dictionary_encode().indices.to_numpy(), line_to_text
        ),
    ]
    return LineFeatures(
        counts, concat_ranges(0, n_raw)[non_blank], lengths, np.column_stack(features)
    )


N_LINE_FEATURES = extract_line_features(pa.array(["a"])).measures.shape[1]


def flat_measures(texts: pa.Array) -> pa.ListArray:
    """Return one flattened list of line features per text."""
    lines = extract_line_features(texts)
    return to_lists(lines.measures.ravel(), lines.counts * N_LINE_FEATURES)
