"""Bloom filters made of built-in aggregates, which spare most rows of a table a shuffle.

A hash picks one 64-bit word, and in it one of 15 cells in each of four lanes. A filter is the table
of its non-zero words. It never has more than ``MAX_WORDS`` of them, so it can always be broadcast:
beyond some 30 million members it only sends more rows the long way, and it never misses one.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    lit,
    min_by,
    pmod,
    shiftleft,
    shiftright,
    try_sum,
    when,
    xxhash64,
)

from riskloom.llm.documents import document_id, row_key, row_struct
from riskloom.llm.staging import Stage, store
from riskloom.operators.joins import null_safe_join

MAX_WORDS = 1 << 21
_HASHES_PER_WORD = 4
_LANES = range(4)
_CELLS = 15
_COUNTER_LIMIT = 15
_LOWEST_BIT_OF_EACH_CELL = int("1" * _CELLS, 16)
_ROW_ID_COLUMNS = ["doc_id", "row_key"]
# Any identity beyond the thousand most repeated has under a thousandth of the rows.
_HOT_IDENTITIES = 1_000


def _bitwise_or_all(values: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), values)


def _cell_mask(key: Column, lane: int) -> Column:
    """A one in the four-bit cell that the hash picks in this lane."""
    position = pmod(xxhash64(key, lit(lane)), lit(_CELLS)).cast("int") * 4
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def _bloom_mask(key: Column) -> Column:
    return _bitwise_or_all([shiftleft(_cell_mask(key, lane), lane) for lane in _LANES])


def _above_one_mask(counters: str) -> Column:
    high_bits = _bitwise_or_all([shiftright(counters, shift) for shift in (1, 2, 3)])
    return high_bits.bitwiseAND(_LOWEST_BIT_OF_EACH_CELL)


def _count_filter_words(rows: DataFrame) -> int:
    return 1 << (rows.count() // _HASHES_PER_WORD).bit_length()


@dataclass(frozen=True)
class BloomFilter:
    """A set of 64-bit hashes that may hold more than was put in, but never less."""

    words: DataFrame
    n_words: int

    @classmethod
    def _folded(cls, words: DataFrame, n_words: int, stage: Stage) -> "BloomFilter":
        n_words = min(n_words, MAX_WORDS)
        groups = words.groupBy(col("word").bitwiseAND(n_words - 1).alias("word"))
        return cls(stage(groups.agg(bit_or("bits").alias("bits"))), n_words)

    @classmethod
    def of_all(
        cls, rows: DataFrame, key: Column, stage: Stage = store
    ) -> "BloomFilter":
        """The filter of every row's hash ``key``."""
        words = rows.select(key.alias("word")).withColumn(
            "bits", _bloom_mask(col("word"))
        )
        return cls._folded(words, _count_filter_words(rows), stage)

    @classmethod
    def of_repeated(cls, rows: DataFrame, key: Column) -> "BloomFilter":
        """The filter of the hashes that more than one row has.

        The rows are first summed into a counting filter with four bits per cell. That one stays
        distributed and grows with the table. A word with more rows than a cell can count may have
        overflowed, so all of its cells pass as repeated.
        """
        n_words = _count_filter_words(rows)
        counters = rows.groupBy(key.bitwiseAND(n_words - 1).alias("word")).agg(
            count("*").alias("n"),
            *[try_sum(_cell_mask(key, lane)).alias(f"lane_{lane}") for lane in _LANES],
        )
        twice = _bitwise_or_all(
            [shiftleft(_above_one_mask(f"lane_{lane}"), lane) for lane in _LANES]
        )
        bits = when(col("n") > _COUNTER_LIMIT, -1).otherwise(twice)
        words = counters.select("word", bits.alias("bits"))
        return cls._folded(
            words.filter(bit_count("bits") >= len(_LANES)), n_words, store
        )

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose hash may be in the filter, and all others. Neither side is shuffled."""
        keyed = rows.select(row_struct(rows), key.alias("key"))
        wanted = _bloom_mask(col("key"))
        same_word = col("key").bitwiseAND(self.n_words - 1) == col("word")
        probed = keyed.join(broadcast(self.words), same_word, "left")
        is_in = col("bits").bitwiseAND(wanted).eqNullSafe(wanted)
        return probed.filter(is_in).select("row.*"), probed.filter(~is_in).select(
            "row.*"
        )


def _split_by_bloom_filter(
    docs: DataFrame, listed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows that ``listed`` may name, as ``row`` with their identity, and all others."""
    suspects, others = BloomFilter.of_all(listed, col("row_key")).split(docs, row_key())
    return suspects.select(row_struct(suspects), document_id(), row_key()), others


def _bloom_anti_join(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows that are not listed. The most repeated listed ones are dropped before a shuffle."""
    suspects, others = _split_by_bloom_filter(docs, listed)
    hottest = broadcast(listed.orderBy(desc("n")).limit(_HOT_IDENTITIES))
    for unwanted in (hottest, listed):
        suspects = null_safe_join(suspects, unwanted, _ROW_ID_COLUMNS, "left_anti")
    return others.union(suspects.select("row.*"))


def _deduplicate_listed_rows(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """One row for each listed identity. A task sends only one of its repeats to the shuffle."""
    suspects, _ = _split_by_bloom_filter(docs, listed)
    any_fixed_order = xxhash64(col("row").cast("string"))
    firsts = suspects.groupBy(_ROW_ID_COLUMNS).agg(
        min_by("row", any_fixed_order).alias("row")
    )
    return null_safe_join(firsts, listed, _ROW_ID_COLUMNS, "left_semi").select("row.*")


def apply_keep_decisions(docs: DataFrame, contested: DataFrame) -> DataFrame:
    """Apply decisions on some rows to all of ``docs``; other rows pass without a shuffle.

    ``contested`` has ``doc_id``, ``row_key`` and ``kept``, once for each row that it decides on.
    Rows with the same id and text stay once if any of them is marked as kept.
    """
    tally = contested.groupBy(_ROW_ID_COLUMNS).agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected = store(tally.filter("NOT kept OR n > 1"))
    rest = _bloom_anti_join(docs, affected)
    repeated = affected.filter("kept")
    return (
        rest
        if repeated.isEmpty()
        else rest.union(_deduplicate_listed_rows(docs, repeated))
    )
