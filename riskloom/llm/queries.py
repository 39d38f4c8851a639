"""Queries that run each corpus operator with default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from riskloom.llm.chat_format import format_conversations
from riskloom.llm.decontamination import find_contamination, split_items
from riskloom.llm.documents import text_or_empty
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.jaccard_join import find_near_duplicates
from riskloom.llm.kernels.crf import LineModel
from riskloom.llm.language_id import fit_language_model, identify_languages
from riskloom.llm.mixing import assign_cyclic_weights, plan_mix
from riskloom.llm.passage_dedup import find_duplicate_passages
from riskloom.llm.quality import MIN_QUALITY, fit_quality_model, score_quality
from riskloom.llm.secret_scan import DETECTORS, scan_secrets
from riskloom.llm.token_counts import count_tokens, resolve_tokenizer_path
from riskloom.sources.tables import read_table

CONTEXT_TOKENS = 1_024
# (number of folds, held-out fold) for each model. Folds are assigned by document id.
LANGUAGE_FOLDS, QUALITY_FOLDS = (3, 1), (5, 0)


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair each conversation and render it as ChatML."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _is_held_out(*LANGUAGE_FOLDS)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id", is_held_out, col("language.lang").alias("lang_pred"), "language.score"
    )


def duplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages of at least 50 words with an exact or near duplicate in an earlier document."""
    return find_duplicate_passages(read_table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents")).drop("row_key")


def _format_spans(findings: Column) -> Column:
    """Format each finding's full match as ``kind:start:end``, sorted by start, then detector."""
    kinds = lit([detector.kind for detector in DETECTORS])

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        span = concat_ws(":", kind, start, finding["end"]).alias("span")
        return struct(
            start.alias("start"), array_position(kinds, kind).alias("rank"), span
        )

    return array_join(sort_array(transform(findings, to_sortable_span))["span"], ",")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and verdict, along with the matched spans.

    Each document is treated as a repository and its source as the owner. Spans cover the full
    match, so an assignment's span starts at its keyword. ``base_sha256`` is a hash of the spans
    that are reported regardless of verdict.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if not detector.tentative
    ]
    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[count_findings("kind", kind) for kind in high_confidence_kinds],
        sha2(_format_spans(filter_findings("kind", *high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("findings")).alias("spans"),
        *[
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ],
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-document sampling plan, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents")).drop("row_key")


def quality_model(spark: SparkSession, sf_dir: str) -> LineModel:
    """Fit the line quality model for a data directory, holding out a fifth of the labels."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out(*QUALITY_FOLDS))
    return fit_quality_model(read_table(spark, sf_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    scored = score_quality(
        read_table(spark, sf_dir, "documents"), quality_model(spark, sf_dir)
    )
    score = col("quality_score")
    predicted = (score >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(*QUALITY_FOLDS), score.alias("score"), predicted
    )


def benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the benchmark table and split its items into questions and answers."""
    return split_items(read_table(spark, sf_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contaminated document with the matching benchmark item and its overlap."""
    docs = read_table(spark, sf_dir, "documents")
    return find_contamination(docs, benchmark_items(spark, sf_dir))
