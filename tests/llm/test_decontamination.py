"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from collections import Counter

import numpy as np
import pytest

from riskloom.llm import decontamination
from riskloom.llm.decontamination import (
    build_bm25_postings,
    drop_contaminated,
    find_contamination,
    split_items,
)
from riskloom.llm.kernels.wand import InvertedIndex
from tests.llm.corpus import apply_random_edits, generate_words, generate_text

BENCHMARK_SCHEMA = "item_id bigint, question string, answer string"
BENCHMARK = [
    (i, generate_text(("q", i), 25), generate_text(("a", i), 15)) for i in range(30)
]
BENCHMARK += [
    (30, generate_text("long", 400), None),
    (None, "Which bird sings at night?", ""),
]
BENCHMARK += [(32, None, None), (33, "Yes.", None), BENCHMARK[0]]


def item(index):
    return " ".join(BENCHMARK[index][1:])


ROWS = [
    (1, f"{generate_text(1, 100)} {item(0)} {generate_text(-1, 10)}"),
    (2, f"{generate_text(2, 50)} {BENCHMARK[1][1]} {generate_text(-2, 50)}"),
    (3, item(2).upper().replace(" ", "!! ")),
    (4, " ".join(apply_random_edits(item(3).split(), 0, 3))),
    (5, f"{generate_text(5, 80_000)} {item(4)} {item(5)}"),
    (6, f"{generate_text(6, 7)} {BENCHMARK[30][1]}"),
    *[(None, "Tell me: which bird sings at night?")] * 2,
    (10, " ".join(item(6).split()[::-1])),
    (11, f"{generate_text(11, 40)} {' '.join(item(7).split()[:6])}"),
    (12, "Yes."),
    (13, None),
    (14, ""),
    *[(i, generate_text(i, 200)) for i in range(20, 40)],
]


@pytest.mark.parametrize("threshold", [0.2, 1.0, 2.5])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    weights = rng.random((60, 200)).round(1) * (
        rng.random((60, 200)) < rng.random((60, 1)) / 4
    )
    terms, entries = np.nonzero(weights)
    index = InvertedIndex(terms, entries, weights[terms, entries])
    query_masks = rng.random((50, len(index.terms))) < rng.random((50, 1)) / 2
    scores = query_masks @ weights[index.terms]
    hits = list(
        index.search(np.nonzero(query_masks)[1], query_masks.sum(axis=1), threshold)
    )
    expected = np.argwhere(scores.round(6) >= threshold).tolist()
    assert expected and [[query, entry] for query, entry, _ in hits] == expected
    assert [score for *_, score in hits] == pytest.approx(
        [scores[q, e] for q, e in expected]
    )


def test_bm25_weights_are_normalized_by_entry_self_score(frame):
    items = frame([(1, [7, 7, 8]), (2, [8])], "item bigint, terms array<bigint>")
    rows = build_bm25_postings(items, 64, lambda df: df).collect()
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare = np.log(2) * 2 / (2 + length_norm)
    common = np.log(1.2) / (1 + length_norm)
    expected = {
        (1, 7): rare / (rare + common),
        (1, 8): common / (rare + common),
        (2, 8): 1,
    }
    assert {(row["item"], row.term): row.weight for row in rows} == pytest.approx(
        expected
    )


def test_flags_only_contaminated_documents(corpus):
    rows = find_contamination(
        corpus(ROWS), corpus(BENCHMARK, BENCHMARK_SCHEMA)
    ).collect()
    expected = [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
        (5, 5),
        (6, 30),
        (None, None),
        (None, None),
    ]
    assert Counter((row.doc_id, row.item_id) for row in rows) == Counter(expected)
    by_item = {row.item_id: row for row in rows}
    assert by_item[0][2:] == (1.0, 1.0, 1.0, 100, 140)
    assert by_item[1][3:] == (1.0, 0.0, 50, 75)
    assert by_item[30][3:] == (1.0, None, 7, 407)


def test_contamination_matches_brute_force(corpus):
    rng = np.random.default_rng(0)
    sizes = [
        (12, 52),
        (10, 200),
        (20, 45),
        (150, 10),
        (30, 1),
        (2, 40),
        (0, 24),
        (7, 7),
    ]
    items = [
        (generate_words((s, "q"), s[0]), generate_words((s, "a"), s[1])) for s in sizes
    ]
    items.append((items[0][0][:6] * 3, items[1][1][:50]))
    texts = []
    for question, answer in items:
        item_words = question + answer
        texts += [question, answer, item_words[:10], item_words[-10:]]
        for gap in (1, 1, 5, 5, 150, 150):
            starts = rng.integers(0, len(item_words) - 3, len(item_words) // 5 + 1)
            texts.append(
                [
                    w
                    for i in starts
                    for w in item_words[i : i + 4] + generate_words(i, gap)
                ]
            )

    expected = set()
    for doc_id, text in enumerate(texts):
        doc_ngrams = {tuple(text[i : i + 4]) for i in range(len(text) - 3)}
        for item_id, (question, answer) in enumerate(items):
            item_words, matched = question + answer, np.zeros(
                len(question + answer), bool
            )
            for i in range(len(item_words) - 3):
                matched[i : i + 4] |= tuple(item_words[i : i + 4]) in doc_ngrams
            overlaps = [
                part.mean() for part in np.split(matched, [len(question)]) if len(part)
            ]
            if matched.sum() >= 10 and max(overlaps) >= 0.5:
                expected.add((doc_id, item_id))

    docs = corpus([(i, " ".join(text)) for i, text in enumerate(texts)])
    benchmark = corpus(
        [(i, " ".join(q), " ".join(a)) for i, (q, a) in enumerate(items)],
        BENCHMARK_SCHEMA,
    )
    actual = {
        (row.doc_id, row.item_id)
        for row in find_contamination(docs, benchmark).collect()
    }
    assert (len(actual & expected), len(actual - expected)) == (len(expected), 0)
    assert (0, 0) in actual


def test_isolated_ngram_does_not_extend_match_span(corpus):
    text = f"{' '.join(item(0).split()[:4])} {generate_text(1, 300)} {item(0)}"
    (row,) = find_contamination(
        corpus([(1, text)]), corpus(BENCHMARK[:1], BENCHMARK_SCHEMA)
    ).collect()
    assert (row.start_word, row.end_word) == (304, 344)


def test_sharded_benchmark_drops_same_documents(corpus, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_TERMS", 600)
    docs = corpus(ROWS)
    clean_docs = drop_contaminated(docs, corpus(BENCHMARK, BENCHMARK_SCHEMA))
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [
        *range(10, 15),
        *range(20, 40),
    ]


def test_empty_benchmark_returns_no_matches(corpus):
    assert (
        find_contamination(corpus(ROWS[:3]), corpus([], BENCHMARK_SCHEMA)).collect()
        == []
    )


def test_splits_items_at_last_question_mark_or_midpoint(corpus):
    texts = [(1, "Why? How? Like so."), (2, "one two\nthree"), (3, None)]
    rows = split_items(corpus(texts, "item_id bigint, text string")).collect()
    assert [row[1:] for row in rows] == [
        ("Why? How?", " Like so."),
        ("one two", "three"),
        ("", ""),
    ]
