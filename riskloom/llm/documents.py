"""Column expressions and joins shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from riskloom.frames import get_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8 text, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows with duplicate or null ids."""
    return xxhash64("doc_id", "text").alias("row_key")


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")


def join_salted(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, spread: str
) -> DataFrame:
    """Inner-join ``skewed_df`` to a lookup table with unique keys, using salting to handle skew.

    The salt is a hash of the ``spread`` column, which distributes each key's rows across tasks.
    Lookup rows are replicated only for the salts that occur, so rare keys add no overhead.
    """
    salted_df = skewed_df.withColumn(
        "salt", pmod(xxhash64(spread), lit(get_parallelism(skewed_df)))
    )
    salted_lookup = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup, [join_key, "salt"]).drop("salt")
