import os
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.kernels.tokens import TokenCounter
from riskloom.llm.token_counts import count_tokens, resolve_tokenizer_path
from tests.llm.corpus import generate_text
from tests.support import physical_plan

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    "the",
    "Über",
    "'s",
    "'ll",
    "42",
    "日本語",
    "😀",
    "é",
    "<|endoftext|>",
    "</s>",
]
SEPARATORS = ["  ", "\n\n", ", ", *"   \n\t.。\x00\x1c\x85\xa0\u2003\u3000"]


@cache
def whole_text_counter(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def eager_cutter(name):
    tokenizer_bytes = Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
    return TokenCounter(
        tokenizer_bytes, name.endswith(".model"), piece_chars=1, batch_bytes=40
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + SEPARATORS), max_size=60).map("".join),
        min_size=1,
    )
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(name, texts):
    counts = eager_cutter(name)(pa.array(texts)).to_pylist()
    assert counts == [*map(whole_text_counter(name), texts)]


def test_splitting_preserves_counts_for_short_whitespace_and_word_combinations():
    parts = [*" \n\xa0\u2003aé'", "<|endoftext|>"]
    texts = ["".join(combination) for combination in product(parts, repeat=5)]
    counts = eager_cutter(TOKENIZER_FILES[0])(pa.array(texts)).to_pylist()
    assert counts == [*map(whole_text_counter(TOKENIZER_FILES[0]), texts)]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_every_tokenizer_supports_splitting_at_word_boundaries(name):
    assert len(list(eager_cutter(name).pieces(generate_text(1, 30)))) == 30


@pytest.mark.parametrize("name", TOKENIZER_FILES[::2])
def test_counts_match_whole_text_tokenization(corpus, name):
    texts = [
        None,
        "",
        " \n ",
        "a <|endoftext|> b",
        generate_text(1, 40_000),
        "z" * 30_000,
        "same",
        "same",
    ]
    docs = corpus([(None if i == 3 else i // 2, text) for i, text in enumerate(texts)])
    counts_df = count_tokens(docs, resolve_tokenizer_path(name))
    assert counts_df.columns == [*docs.columns, "n_tokens"]
    assert "Exchange" not in physical_plan(counts_df)
    expected = [whole_text_counter(name)(text or "") for text in texts]
    assert [row.n_tokens for row in counts_df.collect()] == expected


def test_empty_input_returns_no_rows(corpus):
    assert (
        count_tokens(corpus([]), resolve_tokenizer_path(TOKENIZER_FILES[0])).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_format(corpus):
    with pytest.raises(ValueError, match="tokenizer"):
        count_tokens(corpus([]), "ranks.txt")
