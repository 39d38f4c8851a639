from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm.staging import scratch
from riskloom.sources.tables import read_table
from tests.llm.corpus import CONFLICTING_COLUMNS

JUNK, COPY, NEAR_COPY, LEAK, BLANK, MISSING, LONG = range(10_000, 10_007)


@pytest.fixture(scope="module")
def planted(spark, small_data, tmp_path_factory):
    """Run the pipeline with injected rows; return the IDs labelled good and the input and stage tables."""
    input_dir = tmp_path_factory.mktemp("planted")
    output_dir = tmp_path_factory.mktemp("stages")
    tables = {
        name: pq.read_table(f"{small_data}/{name}.parquet").to_pylist()
        for name in ("documents", "labels", "benchmark")
    }
    documents = tables["documents"]
    benchmark_text = tables["benchmark"][0]["text"]
    good_ids = {label["doc_id"] for label in tables["labels"] if label["quality"] == 1}
    words = " ".join(
        doc["text"] for doc in documents if doc["doc_id"] in good_ids
    ).split()

    def sample_text(step, n_words):
        return f"{' '.join(words[::step][:n_words]).capitalize()}."

    # All injected rows are synthetic, and the junk text is deliberately corrupted.
    texts = {
        -1: sample_text(3, 300),
        JUNK: "BUY!! NOW!! " * 200,
        COPY: sample_text(3, 300),
    }
    texts |= {
        NEAR_COPY: sample_text(3, 290),
        LEAK: f"{sample_text(5, 200)} {benchmark_text}",
        BLANK: "",
        MISSING: None,
    }
    texts |= {
        LONG: "\n".join(sample_text(step, 60) for step in range(7, 400)),
        None: sample_text(4, 100),
    }
    injected = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    tables["documents"] = [
        doc | dict.fromkeys(CONFLICTING_COLUMNS, 1) for doc in documents + injected * 2
    ]
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), input_dir / f"{name}.parquet")
    corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    stage_outputs = {
        name: pq.read_table(output_dir / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    }
    return good_ids, {
        "input": pq.read_table(input_dir / "documents.parquet"),
        **stage_outputs,
    }


def ids(table):
    return set(table["doc_id"].to_pylist())


def test_each_stage_removes_the_expected_injected_rows(planted):
    tables = list(planted[1].values())
    injected_ids = {None, -1, *range(JUNK, LONG + 1)}
    removed = [
        (ids(before) - ids(after)) & injected_ids
        for before, after in zip(tables, tables[1:5])
    ]
    assert removed == [{JUNK, BLANK, MISSING}, {-1}, {NEAR_COPY}, {LEAK}]


def test_good_documents_pass_the_quality_stage(planted):
    good_ids, tables = planted
    assert len(good_ids & ids(tables["quality"])) >= 0.97 * len(good_ids)


def test_filters_preserve_columns_and_mixing_upsamples_only_retained_documents(planted):
    *filtered, mixed = planted[1].values()
    assert all(table.column_names == filtered[0].column_names for table in filtered)
    assert len(ids(filtered[2])) == len(filtered[2])
    counts_by_id = Counter(mixed["doc_id"].to_pylist())
    assert (
        set(counts_by_id) <= ids(filtered[-1]) and 1 < max(counts_by_id.values()) <= 3
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, small_data, name, stage):
    assert stage(
        spark, read_table(spark, small_data, "documents").limit(0), small_data
    ).isEmpty()


def test_scratch_deletes_tables_and_leaves_config_unchanged_on_exit(spark):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with scratch(spark) as stage:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in stage(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert spark.conf.get(config_key) == "false"
