from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import buckets, passage_dedup, passage_search
from riskloom.llm.kernels.passages import sliding_jaccard
from riskloom.llm.kernels.windows import cartesian_nodes, clip_to_overlaps
from riskloom.llm.passage_dedup import find_duplicate_passages, remove_passages
from tests.llm.corpus import (
    apply_random_edits,
    jaccard,
    generate_text,
    shingle_set,
    tokenize,
)
from tests.support import assert_same_rows

LICENCE = generate_text("l", 50)
HALF = generate_text("h", 30)
OTHER_HALF = generate_text("o", 30)
STORY = generate_text("s", 200)
TEXTS = {
    1: f"{generate_text(1, 80)} {LICENCE} {generate_text(-1, 80)}",
    2: f"{generate_text(2, 20)}\n{LICENCE.upper()}\n{generate_text(-2, 20)}",
    3: f"{generate_text(3, 60)} {HALF} {generate_text(-3, 60)}",
    4: f"{generate_text(4, 60)} {OTHER_HALF} {generate_text(-4, 60)}",
    5: f"{generate_text(5, 60)} {HALF} {OTHER_HALF}",
    6: f"{HALF} {OTHER_HALF} {generate_text(6, 60)}",
    7: f"{generate_text(7, 60_000)} {STORY}",
    8: f"{generate_text(8, 70)} " * 3,
    9: "ha " * 20 + "stop " + "ha " * 300,
    10: "ha " * 60,
    11: None,
    12: "",
    13: "too short",
    14: "too short",
    **{
        i: f"{generate_text(i, 30)} {' '.join(apply_random_edits(STORY.split(), i, 3))}"
        for i in range(20, 40)
    },
    **{
        i: f"{generate_text(i, i % 40)} {LICENCE} {generate_text(-i, i % 7)}"
        for i in range(100, 160)
    },
    **{i: generate_text(i, 300) for i in range(200, 220)},
}
ROWS = [*TEXTS.items(), (2, TEXTS[2]), (200, TEXTS[200]), (None, LICENCE)]


@pytest.fixture(scope="module")
def passages(corpus):
    return find_duplicate_passages(corpus(ROWS))


@pytest.fixture(scope="module")
def covered(passages):
    positions_by_doc = defaultdict(set)
    for row in passages.collect():
        positions_by_doc[row.doc_id].update(range(row.start_word, row.end_word))
    return dict(positions_by_doc)


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), min_size=1), st.integers(2, 6)
)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(texts, span):
    hashes = np.array([value << 32 for text in texts for value in text], np.uint64)
    nodes = cartesian_nodes(hashes, np.array([len(text) for text in texts]), span).T
    for text_index, text in enumerate(texts):
        windows = [node[1:] for node in nodes.tolist() if node[0] == text_index]
        for i, j in (
            (i, j) for i in range(len(text)) for j in range(i + span - 1, len(text))
        ):
            min_hashes = [
                text[c] for left, c, right in windows if left <= i <= c <= j <= right
            ]
            assert min_hashes == [min(text[i : j + 1])]


@given(
    st.lists(st.tuples(*[st.integers(0, n) for n in (1, 20, 6)]), min_size=1),
    st.integers(1, 4),
)
def test_interval_join_matches_brute_force_overlap_count(rows, min_depth):
    intervals = [
        (group, range(start, start + extent + 1)) for group, start, extent in rows
    ]
    overlaps = [
        [
            x
            for x in positions
            if sum(g == group and x in other for g, other in intervals) >= min_depth
        ]
        for group, positions in intervals
    ]
    group, start, extent = np.array(rows).T
    actual = zip(*clip_to_overlaps(group, start, start + extent, min_depth))
    assert list(actual) == [
        (index, xs[0], xs[-1]) for index, xs in enumerate(overlaps) if xs
    ]


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=5),
    st.integers(1, 5),
)
def test_sliding_jaccard_matches_set_jaccard(pairs, span):
    left, right = np.array(pairs).T
    starts = range(len(pairs) - span + 1)
    expected = [
        jaccard(set(left[i : i + span]), set(right[i : i + span])) for i in starts
    ]
    assert sliding_jaccard(left, right, span)[: len(starts)].tolist() == expected


def test_reports_only_documents_that_duplicate_an_earlier_passage(covered):
    assert set(covered) == {2, 6, 10, *range(20, 40), *range(100, 160)}


def test_covers_all_exact_fifty_word_duplicates(covered):
    first_doc_by_ngram = {}
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in TEXTS.items()):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                assert covered[doc_id] >= set(range(start, start + 50)), (doc_id, start)


def test_covers_near_duplicates_across_edits(covered):
    assert sum(len(covered[doc_id]) for doc_id in range(20, 40)) >= 0.9 * 20 * 200


def test_first_window_of_each_passage_is_similar_to_its_source(passages):
    rows = passages.collect()
    assert len(rows) == len(set(rows))
    for row in rows:
        passage_words = tokenize(TEXTS[row.doc_id])[row.start_word :][:50]
        source_words = tokenize(TEXTS[row.source_doc_id])[row.source_start_word :][:50]
        assert row.source_doc_id < row.doc_id
        assert (
            jaccard(shingle_set(passage_words), shingle_set(source_words))
            >= row.similarity
            >= 0.75
        )


def test_hot_key_handling_does_not_change_results(corpus, passages, monkeypatch):
    monkeypatch.setattr(buckets, "HOT_KEY_ENTRIES", 4)
    monkeypatch.setattr(buckets, "BUCKET_ENTRIES", 1_000)
    assert_same_rows(find_duplicate_passages(corpus(ROWS[::-1])), passages)


def test_duplicate_rows_of_two_documents_are_verified_as_one_pair(corpus, monkeypatch):
    original_with_text = passage_dedup._with_text
    row_counts = []

    def with_text_spy(*args):
        joined_df = original_with_text(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(passage_dedup, "_with_text", with_text_spy)
    (passage,) = find_duplicate_passages(
        corpus([(1, STORY), (2, f"{STORY} end")] * 40)
    ).collect()
    assert (
        passage.doc_id,
        passage.source_doc_id,
        passage.start_word,
        passage.end_word,
    ) == (2, 1, 0, 200)
    assert row_counts == [1, 1]


def test_texts_sharing_a_doc_id_can_each_be_a_source(corpus):
    docs = corpus(
        [(1, STORY), (1, LICENCE), (2, f"{STORY} end"), (3, f"see {LICENCE}")]
    )
    passages_df = find_duplicate_passages(docs).select(
        "doc_id", "source_doc_id", "start_word", "end_word"
    )
    assert sorted(passages_df.collect()) == [(2, 1, 0, 200), (3, 1, 1, 51)]


def test_variant_detection_matches_brute_force_over_aligned_windows(corpus):
    # Synthetic 60-word passages. In each family, the first and third variants are too dissimilar to match.
    rng = np.random.default_rng(0)
    rows = []
    expected = set()
    for family, n_extra in enumerate([0] * 20 + [3] * 20 + [60]):
        earlier_variants = []
        for variant, edit_positions in enumerate(
            [[22], [], [36], *rng.integers(0, 60, (n_extra, 2))]
        ):
            doc_id, words = (
                100 * family + variant,
                generate_text(("family", family), 60).split(),
            )
            for pos in edit_positions:
                words[pos] = f"changed{pos}"
            window_shingles = [
                shingle_set(words[start : start + 50]) for start in range(11)
            ]
            for start, shingles in enumerate(window_shingles):
                if any(
                    jaccard(shingles, other[start]) >= 0.75
                    for other in earlier_variants
                ):
                    expected.update((doc_id, pos) for pos in range(start, start + 50))
            earlier_variants.append(window_shingles)
            rows.append((doc_id, " ".join(words)))
    duplicates = find_duplicate_passages(corpus(rows)).collect()
    actual = {
        (row.doc_id, pos)
        for row in duplicates
        for pos in range(row.start_word, row.end_word)
    }
    assert (len(actual & expected), len(actual - expected)) == (len(expected), 0)


def test_removes_only_duplicate_passages(corpus, passages, covered):
    docs = corpus(ROWS)
    cleaned_df = remove_passages(docs, passages)
    rows = cleaned_df.collect()
    assert (cleaned_df.columns, len(rows)) == (docs.columns, len(ROWS))
    for row in rows:
        original, removed = dict(ROWS)[row.doc_id], covered.get(row.doc_id, ())
        assert tokenize(row.text) == [
            w for i, w in enumerate(tokenize(original)) if i not in removed
        ]
        assert removed or row.text == original


def test_empty_input_returns_no_passages(corpus):
    assert find_duplicate_passages(corpus([])).collect() == []


def test_common_passage_boundaries_avoid_quadratic_candidates(corpus, monkeypatch):
    original_meetings = passage_search._meetings
    candidate_counts = []
    n_docs = 200

    def meetings_spy(*args):
        candidates_df = original_meetings(*args)
        candidate_counts.append(
            candidates_df.select("piece", "region").distinct().count()
        )
        return candidates_df

    # Synthetic texts. In every other one, a repeated word follows the common passage.
    suffixes = [
        f"filler{n} " * 40 if n % 2 else generate_text(("end", n), 40)
        for n in range(n_docs)
    ]
    rows = [
        (n, f"{generate_text(('start', n), 40)} {LICENCE} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    monkeypatch.setattr(passage_search, "_meetings", meetings_spy)
    passages_df = find_duplicate_passages(corpus(rows)).filter(
        "start_word <= 40 AND end_word >= 90"
    )
    assert {row.doc_id for row in passages_df.collect()} == set(range(1, n_docs))
    assert candidate_counts and sum(candidate_counts) < 10 * n_docs
