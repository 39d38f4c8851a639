"""Detect benchmark contamination in training text with BM25 retrieval and an overlap check.

Spark builds the benchmark's weighted postings and splits them into shards of bounded size. Each
shard is sent to the tasks that scan the corpus, so the corpus itself is never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log1p,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from riskloom.frames import union_by_name
from riskloom.llm.documents import WORD_PATTERN, document_id, text_or_empty
from riskloom.llm.kernels.arrays import index_of, run_start_mask
from riskloom.llm.kernels.leaks import LEAK_TYPE, BenchmarkShard, ContaminationConfig
from riskloom.llm.kernels.wand import InvertedIndex
from riskloom.llm.staging import Stage, scratch, store
from riskloom.llm.text_functions import map_texts
from riskloom.sources.workspace import materialize

SHARD_TERMS = 1_000_000
MAX_SHARD_TERMS = 4_000_000
# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
_EPSILON = 1e-9
_ANALYSED_SCHEMA = "n_words bigint, terms array<bigint>, grams array<bigint>"


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The question ends at the last question mark, or after half of the words if there is none.
    """
    items = benchmark.select("item_id", text_or_empty())
    text = col("text")
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    midpoint = ceil(size(words) / 2).cast("int")
    suffix = substring_index(text, "?", -1)
    question_mark_split = struct(
        left(text, length(text) - length(suffix)).alias("question"),
        suffix.alias("answer"),
    )
    midpoint_split = struct(
        array_join(F.slice(words, 1, midpoint), " ").alias("question"),
        array_join(F.slice(words, midpoint + 1, midpoint), " ").alias("answer"),
    )
    parts = (
        when(text.contains("?"), question_mark_split)
        .otherwise(midpoint_split)
        .alias("parts")
    )
    return items.select("item_id", parts).select("item_id", "parts.*")


def _analyse_items(items: DataFrame, rule: ContaminationConfig) -> DataFrame:
    parts = items.select(
        col("item_id").cast("bigint"),
        text_or_empty("question"),
        text_or_empty("answer"),
    )
    texts = parts.distinct().withColumn("text", concat_ws(" ", "question", "answer"))
    analysed = texts.select(
        xxhash64("item_id", "question", "answer").alias("item"),
        "item_id",
        map_texts(rule.analyse, _ANALYSED_SCHEMA, "question")["n_words"].alias(
            "n_question_words"
        ),
        map_texts(rule.analyse, _ANALYSED_SCHEMA).alias("whole"),
    )
    return analysed.select("item", "item_id", "n_question_words", "whole.*")


def _extract_item_parts(items: DataFrame, rule: ContaminationConfig) -> DataFrame:
    """Return one row per question and answer, with the ``terms`` that overlap it.

    The ``item`` struct records the minimum number of these terms that a leak of the part must
    contain. This lower bound is reached when the matched n-grams do not overlap.
    """
    n_question_words = col("n_question_words")
    terms = col("terms")
    answer_start = greatest(n_question_words - rule.term_words + 2, lit(1))
    question = struct(
        n_question_words.alias("n"), F.slice(terms, 1, n_question_words).alias("terms")
    )
    answer = struct(
        (col("n_words") - n_question_words).alias("n"),
        F.slice(terms, answer_start, size(terms)).alias("terms"),
    )
    parts = items.select(
        "item", posexplode(array(question, answer)).alias("part", "own")
    )
    min_words = greatest(ceil(col("n") * rule.min_overlap - _EPSILON), lit(1))
    min_terms = ceil(
        min_words * (rule.match_words - rule.term_words + 1) / rule.match_words
    )
    key = struct("item", "part", min_terms.alias("least"), size(terms).alias("n_terms"))
    return (
        parts.select("item", "part", "own.*")
        .where("n > 0")
        .select(key.alias("item"), terms)
    )


def _with_thresholds(postings: DataFrame) -> DataFrame:
    """Add each entry's score ``threshold``: the total weight of its lowest-weighted terms.

    A leak contains a known minimum fraction of its part's terms, so it must contain at least that
    fraction of the terms in one of the part's entries.
    """
    entry_window = Window.partitionBy("item", "part", "entry")
    tf = col("tf")
    unit_weight = col("weight") / tf
    required_terms = ceil(col("least") * F.sum(tf).over(entry_window) / col("n_terms"))
    preceding_terms = F.sum(tf).over(entry_window.orderBy(unit_weight, "term")) - tf
    contribution = (
        greatest(least(required_terms - preceding_terms, tf), lit(0)) * unit_weight
    )
    contributions_df = postings.select(
        "item.*", "entry", "term", tf, "weight"
    ).withColumn("counted", contribution)
    threshold = F.sum("counted").over(entry_window).alias("threshold")
    return contributions_df.select("item", "part", "entry", "term", "weight", threshold)


def build_bm25_postings(
    items: DataFrame, max_entry_terms: int, stage: Stage
) -> DataFrame:
    """Build BM25 postings with columns ``item``, ``entry``, ``term``, ``tf`` and ``weight``.

    Each item's ``terms`` are split evenly into entries of at most ``max_entry_terms`` terms.
    Weights are normalised to sum to 1 per entry.
    """
    n_entries = ceil(size("terms") / max_entry_terms)
    totals = items.agg(
        F.sum(n_entries).alias("entries"), F.sum(size("terms")).alias("terms")
    )
    totals = totals.fillna(1).first()
    exploded = items.select(
        "item",
        n_entries.alias("n_entries"),
        size("terms").alias("n"),
        posexplode("terms"),
    )
    entries = exploded.selectExpr(
        "item", "pos * n_entries DIV n AS entry", "col AS term"
    )
    term_freqs = stage(
        entries.groupBy("item", "entry", "term").agg(count("*").alias("tf"))
    )
    doc_freqs = stage(term_freqs.groupBy("term").agg(count("*").alias("df")))

    entry_window = Window.partitionBy("item", "entry")
    tf = col("tf")
    doc_freq = col("df")
    idf = log1p((totals.entries - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = F.sum(tf).over(entry_window) * (totals.entries / totals.terms)
    bm25 = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
    weighted = term_freqs.join(doc_freqs, "term").withColumn("bm25", bm25)
    normalised_weight = col("bm25") / F.sum("bm25").over(entry_window)
    return stage(
        weighted.select(
            "item", "entry", "term", "tf", normalised_weight.alias("weight")
        )
    )


def _build_shard(
    items: DataFrame, postings: DataFrame, rule: ContaminationConfig
) -> BenchmarkShard:
    n_words = items.agg(zeroifnull(F.sum("n_words"))).first()[0]
    if n_words > MAX_SHARD_TERMS:
        raise ValueError(
            f"a shard of the benchmark has {n_words} words; split its longest items"
        )
    items_table = items.toArrow().combine_chunks()
    postings_table = postings.toArrow().sort_by(
        [(key, "ascending") for key in ("item", "part", "entry")]
    )
    item, part, entry, term, weight, threshold = (
        column.to_numpy() for column in postings_table.columns
    )
    is_entry_start = run_start_mask(item, part, entry)
    index = InvertedIndex(
        term.view(np.uint64), np.cumsum(is_entry_start) - 1, weight / threshold
    )
    entry_to_item = index_of(item[is_entry_start], items_table["item"].to_numpy())
    return BenchmarkShard(
        rule, items_table, index, entry_to_item, threshold[is_entry_start]
    )


def _iter_shard_searches(
    items: DataFrame, rule: ContaminationConfig
) -> Iterator[tuple[Column, bool]]:
    """Yield each shard's leak detection column expression and whether more shards follow."""
    with scratch(items.sparkSession) as stage:
        items = stage(_analyse_items(items, rule)).where(
            "size(grams) > 0 AND size(terms) > 0"
        )
        postings = build_bm25_postings(
            _extract_item_parts(items, rule), rule.entry_terms, stage
        )
        postings = stage(_with_thresholds(postings))
        n_words = items.agg(zeroifnull(F.sum("n_words"))).first()[0]
        n_shards = max(math.ceil(n_words / SHARD_TERMS), 1)
        for shard_id in range(n_shards):
            in_shard = pmod("item", lit(n_shards)) == shard_id
            shard = _build_shard(items.where(in_shard), postings.where(in_shard), rule)
            leaks = map_texts(
                shard.find_leaks, ArrayType(from_arrow_type(LEAK_TYPE)).simpleString()
            )
            yield leaks, shard_id + 1 < n_shards


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationConfig = ContaminationConfig()
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    The output has ``doc_id``, ``item_id``, the best entry's ``score``, ``question_overlap``,
    ``answer_overlap``, ``start_word`` and ``end_word``.

    ``items`` has ``item_id``, ``question`` and ``answer``. Words are lower-cased alphanumeric
    tokens, and word offsets are zero-based and end-exclusive. The result is equivalent to comparing
    every full text against every item, and the span is the shortest that covers all matched
    n-grams. The corpus is scanned once per million benchmark words.

    Null and empty texts never match. A null or empty question or answer has a null overlap, and an
    item with fewer than ``rule.match_words`` words never matches. Null ids are preserved. Duplicate
    items count once, while duplicate documents are each reported. If either input is empty, so is
    the result. Other columns are ignored, regardless of name.
    """
    shard_results = []
    for leaks, has_more in _iter_shard_searches(items, rule):
        matches = docs.select(document_id(), leaks.alias("leaks")).select(
            "doc_id", inline("leaks")
        )
        shard_results.append(store(matches) if has_more else matches)
    return union_by_name(shard_results)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationConfig = ContaminationConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    for leaks, has_more in _iter_shard_searches(items, rule):
        clean_docs = docs.where(size(leaks) == 0)
        docs = materialize(clean_docs) if has_more else clean_docs
    return docs
