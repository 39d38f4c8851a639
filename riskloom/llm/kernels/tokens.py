"""Token counting for batches of texts."""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import (
    balanced_slices,
    from_binary,
    segment_offsets,
    segment_sums,
    to_binary,
)

# The end of a word: a letter or digit followed by whitespace or punctuation.
_WORD_END = re.compile(r"(?<=[^\W_])[ \t\n.,;!?。，、]")
_CONTEXT_CHARS = 64
_MAX_KNOWN_WORDS, _MAX_KNOWN_CHARS = 600_000, 40
# UTF-8 encodings of every character that a regex may treat as whitespace.
_WHITE_SPACE = [
    c.encode() for c in map(chr, range(0x3001)) if c.isspace() or c == "\u180e"
]
_ENDS_WHITE_SPACE = np.zeros((256, 256), bool)
for _space in _WHITE_SPACE:
    _ENDS_WHITE_SPACE[(..., *_space[-2:])] = True


def _split_after_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space not preceded by whitespace; return the words and per-text counts."""
    data, sizes = from_binary(texts)
    spaces = np.flatnonzero(data[2:] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces + 2] = ~_ENDS_WHITE_SPACE[data[spaces], data[spaces + 1]]
    is_boundary[segment_offsets(sizes)] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary(data, np.diff(boundaries)).view(pa.string())
    return words, np.diff(np.searchsorted(boundaries, segment_offsets(sizes)))


@dataclass
class TokenCounter:
    """Counts tokens with the serialized tokenizer in ``content``, which each task loads lazily."""

    content: bytes
    is_sentencepiece: bool
    piece_chars: int
    batch_bytes: int
    _known: dict[str, int] = field(default_factory=dict, init=False)

    @cached_property
    def _words_stand_alone(self) -> bool:
        """Whether the tokenizer config guarantees that a space after a word starts a new token."""
        if self.is_sentencepiece:
            return False
        config = json.loads(self.content)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        incompatibilities = [
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True),
            pre_tokenizer.get("add_prefix_space"),
            config.get("normalizer"),
            config["model"].get("dropout"),
        ]
        for token in config.get("added_tokens", []):
            incompatibilities += [
                " " in token["content"],
                token["lstrip"],
                token["rstrip"],
            ]
        return not any(incompatibilities)

    @cached_property
    def _encode(self) -> Callable[[list[str]], Sequence]:
        if self.is_sentencepiece:
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=1)
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )

    def _resume_at(self, text: str, split_pos: int) -> int | None:
        """Return the next chunk's start, or ``None`` if splitting here changes the nearby tokens.

        For tokenizers that add a prefix space, the space at the split position must be skipped.
        """
        left = text[max(split_pos - _CONTEXT_CHARS, 0) : split_pos]
        right = text[split_pos : split_pos + _CONTEXT_CHARS]
        encoded = self._encode([left + right, left, right, right.removeprefix(" ")])
        joined_ids, left_ids, right_ids, stripped_ids = (
            getattr(tokens, "ids", tokens) for tokens in encoded
        )
        if joined_ids == left_ids + right_ids:
            return split_pos
        return split_pos + 1 if joined_ids == left_ids + stripped_ids else None

    def pieces(self, text: str) -> Iterator[str]:
        """Yield chunks, split at the first safe word end after every ``piece_chars`` characters."""
        start, search_pos = 0, self.piece_chars
        while word_end := _WORD_END.search(text, search_pos):
            next_start = self._resume_at(text, word_end.start())
            if next_start is None:
                search_pos = word_end.start() + _CONTEXT_CHARS
            else:
                yield text[start : word_end.start()]
                start = next_start
                search_pos = next_start + self.piece_chars
        yield text[start:]

    def _count(self, texts: list[str]) -> np.ndarray:
        chunks_by_text = [
            [text] if len(text) <= self.piece_chars else [*self.pieces(text)]
            for text in texts
        ]
        chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
        token_counts = np.zeros(len(chunks), np.int64)
        for batch in balanced_slices(
            [len(chunk.encode()) for chunk in chunks], self.batch_bytes
        ):
            token_counts[batch] = [
                len(tokens) for tokens in self._encode(chunks[batch])
            ]
        return segment_sums(
            token_counts,
            np.array([len(text_chunks) for text_chunks in chunks_by_text], np.int64),
        )

    def _count_distinct(self, words: np.ndarray) -> np.ndarray:
        """Return each word's token count, encoding only the words missing from this task's cache."""
        token_counts = np.array([self._known.get(word, -1) for word in words], np.int64)
        cache_misses = np.flatnonzero(token_counts < 0)
        token_counts[cache_misses] = self._count(words[cache_misses].tolist())
        if len(self._known) < _MAX_KNOWN_WORDS:
            new_entries = zip(words[cache_misses], token_counts[cache_misses].tolist())
            self._known.update(
                entry for entry in new_entries if len(entry[0]) <= _MAX_KNOWN_CHARS
            )
        return token_counts

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._words_stand_alone:
            return pa.array(self._count(texts.to_pylist()))
        words, word_counts = _split_after_words(texts)
        encoded = words.dictionary_encode()
        token_counts = self._count_distinct(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            segment_sums(token_counts[encoded.indices.to_numpy()], word_counts)
        )
