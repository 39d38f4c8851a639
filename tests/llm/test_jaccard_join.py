import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from riskloom.llm import buckets, jaccard_join, queries, queries_sql
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    link_near_duplicates,
)
from riskloom.llm.kernels.prefixes import PrefixScheme
from riskloom.llm.staging import scratch
from tests.llm.corpus import (
    apply_random_edits,
    generate_words,
    jaccard,
    generate_text,
    shingle_set,
    tokenize,
)
from tests.support import assert_same_rows, run_sql


def make_texts():
    base_words = generate_words(1, 100)
    chain_words = generate_words(2, 200)
    long_words = generate_words(3, 40_000)
    boundary_words = generate_words(4, 104)
    texts = [" ".join(apply_random_edits(base_words, i, i % 7)) for i in range(70)]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 60, 10)]
    texts += [
        " ".join(words)
        for words in (
            long_words,
            apply_random_edits(long_words, 0, 300),
            boundary_words,
            boundary_words[:79],
            boundary_words[26:],
        )
    ]
    texts += [f"{generate_text(5, 60)} {generate_text(i, 12)}" for i in range(300, 320)]
    texts += [
        None,
        "",
        " \n",
        None,
        "One Two",
        "one\ttwo ",
        "one two three",
        "É",
        "é",
        "ha " * 9,
    ]
    return [*texts, "ha " * 90, "a b c d e f g", "a b c d e f g h"]


ROWS = list(enumerate(make_texts()))
ROWS += [ROWS[0], ROWS[-1], (None, "one two"), (None, "all alone")]


def brute_force_components():
    shingle_sets = [shingle_set(tokenize(text)) for _, text in ROWS]
    groups = [{i} for i in range(len(ROWS))]
    for a, b in combinations(range(len(ROWS)), 2):
        if (
            not shingle_sets[a].isdisjoint(shingle_sets[b])
            and jaccard(shingle_sets[a], shingle_sets[b]) >= 0.75
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    non_null_ids = [
        [ROWS[i][0] for i in group if ROWS[i][0] is not None] for group in groups
    ]
    return [
        (doc_id, len(shingles), min(ids, default=None), len(group))
        for (doc_id, _), shingles, ids, group in zip(
            ROWS, shingle_sets, non_null_ids, groups
        )
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 10), Fraction(1)])
@pytest.mark.parametrize("class_limits", [(), (0,), (3, 6), (0, 0, 5)])
def test_similar_sets_share_signature_within_both_size_bounds(threshold, class_limits):
    rng = random.Random(0)
    frequency = {rng.getrandbits(62): rng.randint(2, 9) for _ in range(90)}
    pools = [list(frequency)[:size] for size in (2, 5, 9, 18, 35, 70, 90)]
    sets = [
        set(rng.sample(p, len(p) - rng.randint(0, len(p) // 3))) for p in pools * 25
    ]
    sorted_tokens = [
        sorted(tokens, key=lambda token: (frequency[token], token)) for tokens in sets
    ]
    batch = pa.record_batch(
        {
            "set_id": range(len(sets)),
            "size": [len(tokens) for tokens in sets],
            "tokens": sorted_tokens,
            "frequencies": [
                [frequency[token] for token in tokens] for tokens in sorted_tokens
            ],
        }
    )
    size_bounds = defaultdict(dict)
    for signature_batch in PrefixScheme(threshold, class_limits).signatures([batch]):
        for row in signature_batch.to_pylist():
            size_bounds[row["set_id"]][row["signature"]] = row["reach"]
    for a, b in combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            shared = size_bounds[a].keys() & size_bounds[b].keys()
            assert any(
                size_bounds[a][s] >= len(sets[b]) and size_bounds[b][s] >= len(sets[a])
                for s in shared
            )


def test_groups_match_brute_force_with_token_combinations_and_hot_keys(
    corpus, monkeypatch
):
    monkeypatch.setattr(buckets, "HOT_KEY_ENTRIES", 10)
    monkeypatch.setattr(buckets, "MAX_HOT_KEYS", 80)
    monkeypatch.setattr(jaccard_join, "_FIRST_PIVOTS", (1, 2))
    rows = find_near_duplicates(
        corpus(ROWS), SimilarityConfig(class_limits=(2, 30))
    ).collect()
    assert Counter(tuple(row[:4]) for row in rows) == Counter(brute_force_components())
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_keeps_one_row_per_group_and_preserves_columns(corpus):
    docs = corpus(ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = {component for _, _, component, _ in brute_force_components()}
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(expected)


def test_links_have_exact_similarity_and_form_expected_components(corpus):
    shingle_sets = {
        doc_id: shingle_set(tokenize(text))
        for doc_id, text in ROWS
        if doc_id is not None
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for doc_id, partner_id, similarity in link_near_duplicates(corpus(ROWS)).collect():
        assert (
            partner_id < doc_id
            and similarity
            == jaccard(shingle_sets[doc_id], shingle_sets[partner_id])
            >= 0.75
        )
        low, high = sorted((component_ids[doc_id], component_ids[partner_id]))
        component_ids = {
            node: low if label == high else label
            for node, label in component_ids.items()
        }
    assert component_ids == {
        row[0]: row[2] for row in brute_force_components() if row[0] is not None
    }


def test_empty_input_returns_no_links(corpus):
    assert link_near_duplicates(corpus([])).isEmpty()


def test_query_matches_reference_sql(spark, small_data):
    expected = run_sql(queries_sql.NEAR_DUPLICATES_SQL, small_data)
    assert_same_rows(queries.near_duplicates(spark, small_data), expected)


def test_each_long_chain_forms_one_component(spark):
    endpoints = xxhash64("id").alias("a"), xxhash64(col("id") + 2).alias("b")
    with scratch(spark) as stage:
        rows = connected_components(
            spark.range(0, 120, 1, 1).select(*endpoints), stage
        ).collect()
    assert sorted(Counter(row.component for row in rows).values()) == [61, 61]


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
