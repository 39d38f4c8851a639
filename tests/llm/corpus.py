"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that could collide with an operator's internal columns, plus a dotted name that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "word",
    "bits",
    "salt",
    "size",
    "kept",
    "row_key",
    "digest",
    "a.b",
)
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed, count: int) -> list[str]:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(seed, count: int) -> str:
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(generate_words(seed, count))


def apply_random_edits(words: list[str], seed, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(str(seed)), list(words)
    for new_word in generate_words((seed, "edit"), n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[new_word], [words[index], new_word], []]
        )
    return words


def lowercase_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").translate(_LOWER_ASCII)


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def shingle_set(words: list[str], width: int = 5) -> set:
    """Return the distinct shingles. Non-empty input shorter than ``width`` forms one shingle."""
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    """Return the Jaccard similarity, or 0 if both sets are empty."""
    return len(left & right) / max(len(left | right), 1)


def with_conflicting_columns(docs):
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return docs.selectExpr("*", *[f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS])
