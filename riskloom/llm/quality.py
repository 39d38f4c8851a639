"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from riskloom.llm.documents import document_id, text_or_empty, row_struct
from riskloom.llm.kernels.arrays import from_lists, owners, run_start_mask
from riskloom.llm.kernels.crf import LineModel
from riskloom.llm.kernels.lines import N_LINE_FEATURES, flat_measures
from riskloom.llm.staging import scratch
from riskloom.llm.text_functions import map_texts

MIN_QUALITY = 0.3
_DOCUMENTS_PER_CHAIN = 2


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
) -> LineModel:
    """Fit the CRF on documents that have a ``quality`` of 0 or 1 in ``labels``.

    Training uses a bounded sample of whole documents in a deterministic random order, limited to
    ``max_documents`` documents and ``max_lines`` total lines. Documents exceeding a tenth of
    ``max_lines`` are excluded. Each line inherits its document's label. Documents are concatenated
    in pairs so the CRF also sees transitions between good and bad lines.

    Rows with a null id, a null label or no text are ignored. Duplicate rows count once, and
    conflicting labels resolve to the lower one. If there is no labelled text, every line scores 0.5.
    """
    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy(document_id())
    doc_labels = doc_labels.agg(F.min("quality").cast("bigint").alias("label"))
    matched_labels = doc_labels.join(docs.select(document_id()), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    texts = docs.select(document_id(), text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    features = texts.select(
        xxhash64("doc_id", "text").alias("draw"),
        "label",
        map_texts(flat_measures, "array<double>").alias("measures"),
    )
    with scratch(docs.sparkSession) as stage:
        features = stage(features.dropDuplicates(["draw"]))
        line_counts = features.select(
            "draw", (size("measures") / N_LINE_FEATURES).alias("n_lines")
        )
        eligible = line_counts.filter(col("n_lines").between(1, max_lines / 10))
        eligible = eligible.orderBy("draw").limit(max_documents)
        running_totals = eligible.withColumn(
            "total", F.sum("n_lines").over(Window.orderBy("draw"))
        )
        within_budget = broadcast(running_totals.filter(col("total") <= max_lines))
        sample = (
            features.join(within_budget, "draw", "left_semi").toArrow().sort_by("draw")
        )

    values, lengths = from_lists(sample["measures"].combine_chunks())
    doc_indices = owners(lengths // N_LINE_FEATURES)
    is_chain_start = run_start_mask(doc_indices // _DOCUMENTS_PER_CHAIN)
    line_labels = sample["label"].to_numpy()[doc_indices]
    return LineModel.fit(
        values.reshape(-1, N_LINE_FEATURES), line_labels, is_chain_start, penalty
    )


def label_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``lines`` with each non-blank line's zero-based ``number``, ``n_chars`` and ``p_good``."""
    return_type = "array<struct<number: bigint, n_chars: bigint, p_good: double>>"
    return docs.withColumn("lines", map_texts(model.label_lines, return_type))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``quality_score``, the mean of ``p_good`` weighted by line length.

    The score depends only on the text and uses every line, with no truncation. No shuffle is
    required. Null, empty and blank texts score 0. Rows are scored independently, including
    duplicates, and empty input returns an empty result. Other columns are preserved, but an
    existing ``quality_score`` column is overwritten.
    """
    return docs.withColumn("quality_score", map_texts(model.score_texts, "double"))


def drop_low_quality(
    docs: DataFrame, model: LineModel, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Keep rows whose :func:`score_quality` is at least ``min_score``, preserving the schema."""
    scored = score_quality(docs.select(row_struct(docs), "text"), model)
    return scored.filter(col("quality_score") >= min_score).select("row.*")
