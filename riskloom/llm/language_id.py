"""Language identification using word frequencies with character n-gram backoff.

Implements the HeLI method (Jauhiainen, Lindén and Jauhiainen 2016).
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from riskloom.frames import collect_bounded, local_frame
from riskloom.llm.documents import text_or_empty
from riskloom.llm.kernels.arrays import index_of
from riskloom.llm.kernels.backoff import (
    WHOLE_WORD,
    LanguageModel,
    count_grams,
    count_words,
)
from riskloom.llm.staging import scratch
from riskloom.llm.text_functions import map_texts

MAX_LANGUAGES = 2_000
MAX_MODEL_BYTES = 128 << 20
_COUNTS_SCHEMA = "lang string, order int, text string, n bigint"


def _build_language_model(
    frequencies: DataFrame,
    languages: list[str],
    orders: range,
    default_frequency: float,
) -> LanguageModel:
    """Collect frequencies into dense matrices for the executors, enforcing ``MAX_MODEL_BYTES``."""
    row_bytes = octet_length("text") + 4 * len(languages)
    model_bytes = (
        frequencies.select("order", "text").distinct().agg(F.sum(row_bytes)).first()[0]
        or 0
    )
    if model_bytes > MAX_MODEL_BYTES:
        raise ValueError(f"the model would take {model_bytes} bytes; raise min_share")
    table = frequencies.toArrow()
    features = []
    log_frequencies = []
    for order in orders:
        rows = table.filter(pc.field("order") == order)
        encoded = rows["text"].combine_chunks().dictionary_encode()
        lang_indices = index_of(
            rows["lang"].combine_chunks(), pa.array(languages, pa.string())
        )
        matrix = np.full(
            (len(encoded.dictionary), len(languages)),
            math.log(default_frequency),
            np.float32,
        )
        matrix[encoded.indices.to_numpy(), lang_indices] = np.log(
            rows["share"].to_numpy()
        )
        features.append(encoded.dictionary)
        log_frequencies.append(matrix)
    return LanguageModel(languages, features, log_frequencies)


def fit_language_model(
    docs: DataFrame, max_order: int = 5, min_share: float = 5e-6
) -> LanguageModel:
    """Fit word and character n-gram frequencies on the full text of rows with a non-null ``lang``.

    Words are lowercased sequences of letters. N-gram counts are derived from distinct words, which
    are far fewer than word occurrences. A language's vocabulary includes a word or n-gram if its
    relative frequency within that language and order is at least ``min_share``. This caps the
    vocabulary at ``1 / min_share`` entries per order, regardless of corpus size. Features found
    only in other languages' vocabularies default to a frequency of ``min_share / 3``.

    Null and empty texts are ignored, and duplicate rows are counted each time. If there are no
    labelled words, the model has no languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        text_or_empty("lang"), text_or_empty()
    )
    orders = range(WHOLE_WORD, max_order + 1)

    def sum_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy("lang", "order", "text").agg(
            F.sum("n").alias("n")
        )

    with scratch(docs.sparkSession) as stage:
        word_counts = stage(
            sum_counts(labelled.mapInArrow(count_words, _COUNTS_SCHEMA))
        )
        ngram_counts = stage(
            sum_counts(
                word_counts.mapInArrow(
                    partial(count_grams, max_order=max_order), _COUNTS_SCHEMA
                )
            )
        )
        counts = word_counts.union(ngram_counts)
        totals = counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
        rows = collect_bounded(totals, MAX_LANGUAGES * len(orders), "frequency tables")
        totals = broadcast(local_frame(docs.sparkSession, rows, totals.schema))
        frequencies = (
            counts.join(totals, ["lang", "order"])
            .select("lang", "order", "text", (col("n") / col("total")).alias("share"))
            .filter(col("share") >= min_share)
        )
        ranked_langs = sorted(
            (-row.total, row.lang) for row in rows if row.order == WHOLE_WORD
        )
        return _build_language_model(
            frequencies, [lang for _, lang in ranked_langs], orders, min_share / 3
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct with the most likely ``lang`` and its ``score`` from 0 to 1.

    Each word contributes its log frequency in each language, with no truncation. Out-of-vocabulary
    words back off to the mean over their longest known character n-grams. No shuffle is required.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language with the most training words. Rows are scored independently,
    including duplicates, and empty input returns an empty result. Other columns are preserved, but
    an existing ``language`` column is overwritten.
    """
    return docs.withColumn(
        "language", map_texts(model.predict, "lang string, score double")
    )
