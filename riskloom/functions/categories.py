"""Encode and decode categorical labels."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, when


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return lit(list(values)).cast("array<string>")


def category_index(label: Column, levels: Sequence[str], null_as: str) -> Column:
    """Return the label's 0-based index in ``levels``, or -1. Null is looked up as ``null_as``."""
    return (
        array_position(string_array(levels), coalesce(label, lit(null_as))) - 1
    ).cast("int")


def encode_label(label: Column, codes: Mapping[str, int]) -> Column:
    """Return the label's code as a double, or null for an unknown label."""
    return coalesce(*[when(label == text, float(code)) for text, code in codes.items()])


def decode_label(
    code: Column, codes: Mapping[str, int], fallback: str | None = None
) -> Column:
    """Return the code's label, or ``fallback`` for a null or unknown code."""
    labels = [when(code == number, text) for text, number in codes.items()]
    return coalesce(*labels, lit(fallback))


def label_or_fallback(label: Column, allowed: Iterable[str], fallback: str) -> Column:
    """Return the label if it is in ``allowed``, otherwise ``fallback``."""
    return when(label.isin(list(allowed)), label).otherwise(fallback)
