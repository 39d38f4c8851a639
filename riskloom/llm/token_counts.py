"""Count tokens by batch encoding in an Arrow UDF that returns only the lengths."""

import os
from pathlib import Path

from pyspark.sql import DataFrame

from riskloom.llm.kernels.tokens import TokenCounter
from riskloom.llm.text_functions import map_texts
from riskloom.sources.workspace import read_small_file


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, defaulting to the local ``$TOKENIZER_DIR``."""
    if directory:
        return f"{directory}/{name}"
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"file:{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    piece_chars: int = 8_192,
    batch_bytes: int = 1 << 17,
) -> DataFrame:
    """Add ``n_tokens``, each text's token count without added tokens, padding or truncation.

    The tokenizer is a ``.json`` file from the ``tokenizers`` library or a SentencePiece ``.model``.
    It is read once and shipped with the tasks. Texts are split about every ``piece_chars``
    characters, at word boundaries verified not to affect tokenization, and the chunks are encoded
    in batches of about ``batch_bytes``. Memory usage is therefore independent of the longest text,
    except that a span with no safe boundary remains a single chunk. For a plain byte-level
    tokenizer, every space after a word is a safe boundary; texts are split at all of them, and
    each task encodes each distinct chunk once. No shuffle is required.

    Null and empty texts have zero tokens. Each row is counted independently, including duplicates,
    and empty input returns an empty result. Other columns pass through, but an existing
    ``n_tokens`` column is overwritten.
    """
    if not tokenizer_path.endswith((".json", ".model")):
        raise ValueError(f"expected a .json or .model tokenizer, not {tokenizer_path}")
    if piece_chars < 1:
        raise ValueError("piece_chars must be at least 1")
    tokenizer_bytes = read_small_file(docs.sparkSession, tokenizer_path)
    counter = TokenCounter(
        tokenizer_bytes, tokenizer_path.endswith(".model"), piece_chars, batch_bytes
    )
    return docs.withColumn("n_tokens", map_texts(counter, "bigint"))
