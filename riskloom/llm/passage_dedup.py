"""Exact and near-duplicate passage detection across documents using compact windows.

Follows Peng, Wang and Deng (2023). For each of several hash functions, the Cartesian tree of a
text's shingle hashes groups all its long subsequences into a few windows, each with a single
min-hash. Windows are joined on that min-hash, and the texts are compared wherever the joined
intervals overlap for enough hash functions.

A single earlier occurrence makes a passage a duplicate. Each window is therefore first joined to
the earliest window with the same min-hash, so comparisons grow linearly with the number of copies.
``passage_search`` then checks any unmatched spans against the other earlier texts.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    struct,
    xxhash64,
)

from riskloom.frames import union_by_name
from riskloom.llm import buckets
from riskloom.llm.bloom import BloomFilter
from riskloom.llm.buckets import (
    REPEATED_KEYS_FIELD,
    packed_schema,
    map_buckets,
    plan_buckets,
)
from riskloom.llm.documents import document_id, text_or_empty, row_struct
from riskloom.llm.kernels.passages import cut_excerpts, verify, remove_word_spans
from riskloom.llm.kernels.windows import (
    COLLISION_LAYOUT,
    WINDOW_LAYOUT,
    PassageDedupConfig,
    WindowJoin,
    count_windows,
)
from riskloom.llm.passage_search import find_remaining_passages
from riskloom.llm.staging import Stage, scratch, store

_INTERVAL_FIELDS = "shifts array<bigint>, firsts array<bigint>, lasts array<bigint>"
_CANDIDATES_SCHEMA = (
    f"doc_id bigint, sources array<bigint>, {_INTERVAL_FIELDS}, "
    "shared_firsts array<bigint>, shared_lasts array<bigint>, "
    "borrowed_firsts array<bigint>, borrowed_lasts array<bigint>"
)
_EXCERPTS_SCHEMA = f"doc_id bigint, source_id bigint, excerpt array<bigint>, {_INTERVAL_FIELDS}, places array<bigint>"
_VERIFIED_SCHEMA = (
    "doc_id bigint, source_id bigint, "
    "passages array<struct<start: bigint, end: bigint, source_start: bigint, similarity: double>>, "
    "unconfirmed array<struct<start: bigint, digest: bigint>>"
)


def _deduplicate_texts(docs: DataFrame, stage: Stage) -> DataFrame:
    """Deduplicate on id and text, so a document pair is not verified for every pair of its rows.

    Only texts with duplicate ids are shuffled.
    """
    texts = docs.select(document_id(), text_or_empty()).filter("doc_id IS NOT NULL")
    duplicate_ids = stage(texts.groupBy("doc_id").count().filter("count > 1"))
    key = xxhash64("doc_id")
    if duplicate_ids.isEmpty():
        return texts
    possible_duplicates, unique_texts = BloomFilter.of_all(
        duplicate_ids, key, stage
    ).split(texts, key)
    return unique_texts.union(stage(possible_duplicates.distinct()))


def _find_candidates(
    texts: DataFrame, rule: PassageDedupConfig, stage: Stage
) -> DataFrame:
    window_stats = texts.mapInArrow(
        partial(count_windows, rule=rule), f"n_windows bigint, {REPEATED_KEYS_FIELD}"
    )
    n_buckets, hot_keys = plan_buckets(stage(window_stats), "n_windows")
    window_join = WindowJoin(rule, n_buckets, hot_keys, buckets.HOT_KEY_ENTRIES)
    windows = texts.mapInArrow(window_join.post, packed_schema(WINDOW_LAYOUT))
    collisions = map_buckets(
        windows, window_join.collide, packed_schema(COLLISION_LAYOUT)
    )
    return stage(
        map_buckets(collisions, window_join.join_intervals, _CANDIDATES_SCHEMA)
    )


def _with_text(rows: DataFrame, texts: DataFrame, key: str, stage: Stage) -> DataFrame:
    """Join document text on ``key``, using a Bloom filter to avoid shuffling unreferenced texts."""
    id_filter = BloomFilter.of_all(rows, xxhash64(key), stage)
    referenced_texts, _ = id_filter.split(texts, xxhash64("doc_id"))
    return rows.join(referenced_texts.withColumnRenamed("doc_id", key), key)


def _match_unconfirmed_spans(
    verified: DataFrame, rule: PassageDedupConfig, stage: Stage
) -> DataFrame:
    """Match unconfirmed spans against each other by digest.

    A passage assembled from several earlier texts has those texts as candidates but matches none
    of them. Its copies fail verification in the same way, so they can be matched here.
    """
    spans = verified.select("doc_id", inline("unconfirmed"))
    id_ranges = spans.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared_spans = stage(
        spans.join(stage(id_ranges.filter("source_id < last_id")), "digest")
    )
    originals = shared_spans.filter("doc_id = source_id").groupBy("digest")
    source_starts = stage(originals.agg(F.min("start").alias("source_start")))
    duplicates = (
        shared_spans.filter("doc_id > source_id")
        .join(source_starts, "digest")
        .drop("digest", "last_id")
    )
    return duplicates.withColumns(
        {"end": col("start") + rule.min_words, "similarity": lit(1.0)}
    )


def _merge_overlapping_passages(passages: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping passages for each document and source pair."""
    pair_window = Window.partitionBy("doc_id", "source_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_ids = passages.withColumn("gap", col("start") > prev_max_end).withColumn(
        "number", count_if("gap").over(pair_window)
    )
    merged = with_group_ids.groupBy(
        "doc_id", col("source_id").alias("source_doc_id"), "number"
    ).agg(
        F.min("start").alias("start_word"),
        F.max("end").alias("end_word"),
        F.min(struct("start", "source_start"))["source_start"].alias(
            "source_start_word"
        ),
        F.min("similarity").alias("similarity"),
    )
    return merged.drop("number")


def find_duplicate_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return one row per duplicate passage and its lower-id source document: ``doc_id``,
    ``source_doc_id``, ``start_word``, ``end_word``, ``source_start_word`` and ``similarity``.

    Words are split on ASCII whitespace and compared with A-Z lowercased. Offsets are zero-based and
    end-exclusive. Every word of a passage belongs to a span of ``rule.min_words`` words verified
    against the source; ``similarity`` is the minimum over those spans. Among documents containing
    an identical span, at most one is not reported. A span that shares ``rule.min_collisions``
    min-hashes with earlier documents is compared with each candidate source, aligned on a shared
    shingle, until a near duplicate is found or the candidates are exhausted.

    Texts are not truncated; null, empty and short texts yield no passages. Duplicates within a
    single document are ignored. Rows with a null id are skipped, and duplicate rows count once.
    Empty input returns an empty result. Other columns are ignored, regardless of name.
    """
    with scratch(docs.sparkSession) as stage:
        texts = _deduplicate_texts(docs, stage)
        candidates = _find_candidates(texts, rule, stage)
        candidate_texts = _with_text(
            candidates.filter("size(sources) > 0"), texts, "doc_id", stage
        )
        excerpts = stage(
            candidate_texts.mapInArrow(
                partial(cut_excerpts, rule=rule), _EXCERPTS_SCHEMA
            )
        )
        pairs = _with_text(excerpts, texts, "source_id", stage)
        verified = stage(pairs.mapInArrow(partial(verify, rule=rule), _VERIFIED_SCHEMA))
        passages = verified.select("doc_id", "source_id", inline("passages"))
        passages = stage(
            passages.unionByName(_match_unconfirmed_spans(verified, rule, stage))
        )
        remaining_passages = find_remaining_passages(
            texts, candidates, passages, rule, stage
        )
        return store(
            _merge_overlapping_passages(union_by_name([passages, *remaining_passages]))
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all documents with the passages from :func:`find_duplicate_passages` removed.

    A fully duplicated text becomes empty. Other rows, including those with null text, are unchanged.
    """

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            (text.as_py(), text_spans.as_py()) for text, text_spans in zip(texts, spans)
        )
        return pa.array(
            (remove_word_spans(t, s) if t and s else t for t, s in rows), texts.type
        )

    span = struct(col("start_word").alias("start"), col("end_word").alias("end"))
    spans = store(passages.groupBy("doc_id").agg(collect_set(span).alias("spans")))
    key = xxhash64(document_id())
    candidate_docs, unaffected_docs = BloomFilter.of_all(spans, key).split(docs, key)
    joined = candidate_docs.select(row_struct(candidate_docs), document_id()).join(
        spans, "doc_id", "left"
    )
    cleaned_row = col("row").withField("text", remove_spans("row.text", "spans"))
    return unaffected_docs.union(
        joined.select(cleaned_row.alias("row")).select("row.*")
    )
