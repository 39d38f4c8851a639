"""Per-batch word and character n-gram counting, and language identification with backoff."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels.arrays import (
    index_of,
    from_binary,
    segment_offsets,
    concat_ranges,
    segment_sums,
    to_binary,
)
from riskloom.llm.kernels.words import (
    NOT_LETTERS,
    TokenizedTexts,
    split_normalised_words,
    iter_text_batches,
)

UNDETERMINED = "und"
WHOLE_WORD = 0


def character_grams(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the ``order``-character n-grams of each space-padded word and the count per word."""
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    data = from_binary(padded)[0]
    lengths = pc.utf8_length(padded).to_numpy()
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    counts = np.maximum(lengths - order + 1, 0)
    first_char_idx = concat_ranges(segment_offsets(lengths)[:-1], counts)
    starts = char_offsets[first_char_idx]
    sizes = char_offsets[first_char_idx + order] - starts
    return (
        to_binary(data[concat_ranges(starts, sizes)], sizes).view(pa.string()),
        counts,
    )


def _count_features(
    languages: pa.Array, tokens: TokenizedTexts, weights: np.ndarray, order: int
) -> pa.RecordBatch:
    """Count occurrences by language and feature, weighting each by its row's weight."""
    encoded = languages.dictionary_encode()
    vocab_size = max(len(tokens.vocabulary), 1)
    keys = (
        np.repeat(
            encoded.indices.to_numpy().astype(np.int64) * vocab_size, tokens.counts
        )
        + tokens.ids
    )
    table = pa.table({"key": keys, "n": np.repeat(weights, tokens.counts)})
    sums = table.group_by("key", use_threads=False).aggregate([("n", "sum")])
    language_ids, feature_ids = np.divmod(sums["key"].to_numpy(), vocab_size)
    return pa.record_batch(
        {
            "lang": encoded.dictionary.take(language_ids),
            "order": np.full(len(feature_ids), order, np.int32),
            "text": tokens.vocabulary.take(feature_ids).cast(languages.type),
            "n": sums["n_sum"].to_numpy(),
        }
    )


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts by language."""
    for batch in iter_text_batches(batches):
        words = split_normalised_words(batch["text"], NOT_LETTERS)
        yield _count_features(
            batch["lang"], words, np.ones(len(batch), np.int64), WHOLE_WORD
        )


def count_grams(
    batches: Iterable[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial character n-gram counts, computed from word counts."""
    for batch in iter_text_batches(batches):
        for order in range(1, max_order + 1):
            ngrams, counts = character_grams(batch["text"], order)
            encoded = ngrams.dictionary_encode()
            tokens = TokenizedTexts(
                encoded.dictionary, encoded.indices.to_numpy(), counts
            )
            yield _count_features(batch["lang"], tokens, batch["n"].to_numpy(), order)


@dataclass(frozen=True)
class LanguageModel:
    """Vocabulary and per-language log frequencies for each n-gram order (0 is whole words)."""

    languages: list[str]
    features: list[pa.Array]
    log_frequencies: list[np.ndarray]

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Score each word by language.

        Out-of-vocabulary words back off to the mean score of their longest known character n-grams.
        """
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        feature_ids = index_of(words, self.features[WHOLE_WORD])
        scores[feature_ids >= 0] = self.log_frequencies[WHOLE_WORD][
            feature_ids[feature_ids >= 0]
        ]
        oov_idx = np.flatnonzero(feature_ids < 0)
        for order in range(len(self.features) - 1, WHOLE_WORD, -1):
            ngrams, counts = character_grams(words.take(oov_idx), order)
            feature_ids = index_of(ngrams, self.features[order])
            n_known = segment_sums(feature_ids >= 0, counts)
            sums = segment_sums(
                self.log_frequencies[order][feature_ids[feature_ids >= 0]], n_known
            )
            scores[oov_idx] = sums / np.maximum(n_known, 1)[:, None]
            oov_idx = oov_idx[n_known == 0]
        return scores

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its softmax probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            words = split_normalised_words(texts, NOT_LETTERS)
            word_scores = self._word_scores(words.vocabulary).T
            totals = np.array(
                [segment_sums(row[words.ids], words.counts) for row in word_scores]
            )
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels[has_letters] = np.array(self.languages, object)[
                totals.argmax(axis=0)
            ][has_letters]
            confidence[has_letters] = (
                1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)[has_letters]
            )
        columns = [pa.array(labels, texts.type), confidence]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])
