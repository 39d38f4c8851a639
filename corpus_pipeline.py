"""Build a training corpus: quality filtering, deduplication, decontamination and source mixing.

Each stage takes the session, the previous stage's output, and the data directory containing the
labels and the benchmark. Input columns are preserved regardless of their names, and empty input
produces empty output. Each document is evaluated on its full text.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.mixing import assign_cyclic_weights, mix_sources
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.queries import benchmark_items, quality_model
from riskloom.sources.tables import read_table, overwrite_table
from riskloom.sources.workspace import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts using a classifier trained on ``sf_dir`` labels."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster and all blank texts."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question or answer."""
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights cycling through 1, 2 and 3, and add an ``epoch`` column."""
    return mix_sources(docs, assign_cyclic_weights(docs))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, writing each result to a table named for its stage."""
    output_dir = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
