"""Exact duplicates, found with a two-pass Bloom filter and built-in functions alone."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from riskloom.llm.bloom import BloomFilter, apply_keep_decisions
from riskloom.llm.documents import document_id, join_salted, row_key, text_or_empty
from riskloom.llm.staging import store


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # On plain ASCII, ``lower`` gives the same text several times faster.
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    and the ``row_key``.

    Texts are equal if they are identical after lower-casing A-Z, and the largest id of a group
    stays. The first pass over the digests builds the filter of those that may repeat. The second
    sends only the rows that it matches through a shuffle; the others are groups of one.

    A null text equals the empty text, and a null id loses against any other. Repeated rows each
    count toward the group's size, and exactly one row of a group is ``kept``. Texts of any length
    are hashed whole. An empty table gives an empty result. Other columns are ignored, whatever
    their names.
    """
    texts = docs.select(document_id(), row_key(), text_or_empty())
    digest = unhex(sha2(lower_ascii(col("text")), 256)).alias("digest")
    # Once stored, this number tells even identical rows apart, and no retry can change it.
    number = monotonically_increasing_id().alias("number")
    hashed = store(texts.select("doc_id", "row_key", digest, number))
    key = xxhash64("digest")
    suspects, singles = BloomFilter.of_repeated(hashed, key).split(hashed, key)

    precedence = struct("doc_id", "row_key", "number")
    groups = suspects.groupBy("digest").agg(
        F.max(precedence).alias("winner"), count("*").alias("group_size")
    )
    grouped = join_salted(suspects, groups, "digest", spread="number")
    alone = {"winner": precedence, "group_size": lit(1)}
    return grouped.unionByName(singles.withColumns(alone)).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("number") == col("winner.number")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that :func:`find_exact_copies` keeps, one per distinct text, with all columns."""
    return apply_keep_decisions(
        docs, find_exact_duplicates(docs).filter(col("group_size") > 1)
    )
