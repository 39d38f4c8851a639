import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.llm.kernels.crf import forward_backward
from riskloom.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    label_lines,
    score_quality,
)
from riskloom.llm.queries import quality_scores
from tests.llm.corpus import generate_words, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def good_line(seed):
    return f"{generate_text(seed, 12 + seed % 20).capitalize()}."


def junk_line(seed):
    """Generate a synthetic line of deliberately corrupted text."""
    return " ".join(
        f"{word.upper()}$$$" for word in generate_words(seed, 12 + seed % 20)
    )


def make_multiline_text(make_line, seed, n_lines=5):
    return "\n".join(make_line(seed * 100 + i) for i in range(n_lines))


@pytest.fixture(scope="module")
def model(corpus):
    rows = [
        (i, make_multiline_text(good_line if i % 2 else junk_line, i))
        for i in range(80)
    ]
    rows += [(80, None), (81, ""), (None, "x"), rows[0]]
    labels = [(i, i % 2) for i in range(82)] + [(0, 1), (1, None), (None, 1), (999, 0)]
    return fit_quality_model(
        corpus(rows), corpus(labels, LABEL_SCHEMA), max_documents=70, max_lines=300
    )


@pytest.mark.parametrize("n_lines", [1, 2, 3, 6, 9])
def test_marginals_match_brute_force_enumeration(n_lines):
    rng = np.random.default_rng(n_lines)
    scores = rng.normal(size=n_lines) * 3
    transitions = rng.normal(size=(2, 2))
    is_first = np.arange(n_lines) % 4 == 0
    labellings = np.array(list(product([0, 1], repeat=n_lines)))
    transition_scores = (
        transitions[np.roll(labellings, 1, axis=1), labellings] @ ~is_first
    )
    weights = np.exp(labellings @ scores + transition_scores)
    joint, log_partition = forward_backward(scores, transitions, is_first)
    assert joint[:, 1].sum(axis=0) == pytest.approx(
        weights @ labellings / weights.sum()
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_lines_are_labelled_individually_and_weighted_by_length(corpus, model):
    mixed_text = f"{make_multiline_text(good_line, 90, 3)}\n\n{make_multiline_text(junk_line, 91, 2)}\n{good_line(5)}"
    row = score_quality(label_lines(corpus([(1, mixed_text)]), model), model).first()
    assert {line.number: round(line.p_good) for line in row.lines} == dict(
        zip([0, 1, 2, 4, 5, 6], [1, 1, 1, 0, 0, 1])
    )
    weighted_mean = np.average(
        [x.p_good for x in row.lines], weights=[x.n_chars for x in row.lines]
    )
    assert row.quality_score == pytest.approx(weighted_mean)


def test_quality_filter_applies_per_document_and_preserves_columns(corpus, model):
    good = make_multiline_text(good_line, 92)
    junk = make_multiline_text(junk_line, 93)
    long_junk = f"{good}\n{make_multiline_text(junk_line, 94, 5_000)}"
    rows = [
        (1, good),
        (1, good),
        (None, good),
        (2, junk),
        (3, None),
        (4, " \n"),
        (5, long_junk),
    ]
    docs = corpus(rows)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1, None]


def test_model_fitted_without_labels_gives_neutral_line_scores(corpus):
    docs = corpus([(1, "some text"), (2, None)])
    model = fit_quality_model(docs, corpus([], LABEL_SCHEMA))
    assert [row.quality_score for row in score_quality(docs, model).collect()] == [
        0.5,
        0.0,
    ]
    assert score_quality(corpus([]), model).collect() == []


def test_held_out_documents_are_classified(spark, medium_data):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, medium_data).collect()
    }
    for row in rows_by_id.values():
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [label for label in labels if rows_by_id[label["doc_id"]].held_out]
    for quality in (0, 1):
        predictions = [
            rows_by_id[x["doc_id"]].predicted
            for x in held_out
            if x["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0
