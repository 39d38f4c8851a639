from collections import Counter

import pytest
from pyspark.sql.functions import col

from riskloom.llm import bloom
from riskloom.llm.bloom import apply_keep_decisions
from riskloom.llm.documents import row_key
from tests.support import physical_plan

SCHEMA = "doc_id bigint, text string, decision boolean, tags map<string, int>"
ROWS = [
    *[
        (1, "stays", True, None),
        (2, "goes", False, None),
        (2, "shares an id", None, None),
    ],
    *[(None, "stays once", i == 0, {"copy": i}) for i in range(300)],
    *[(3, "stays once too", True, None)] * 2,
    *[(4, "all go", False, None)] * 200,
    *[(None, None, None, None)] * 3,
]
EXPECTED_TEXT_COUNTS = {
    "stays": 1,
    "shares an id": 1,
    "stays once": 1,
    "stays once too": 1,
    None: 3,
}


def apply_decisions(docs):
    decisions = docs.select("doc_id", row_key(), col("decision").alias("kept"))
    return apply_keep_decisions(docs, decisions.dropna(subset="kept"))


@pytest.mark.parametrize("hot_identities", [1, 1_000])
def test_keeps_rows_without_decision_despite_bloom_false_positives(
    corpus, monkeypatch, hot_identities
):
    monkeypatch.setattr(bloom, "_HOT_IDENTITIES", hot_identities)
    monkeypatch.setattr(
        bloom.BloomFilter, "split", lambda _, df, key: (df, df.limit(0))
    )
    assert (
        Counter(row.text for row in apply_decisions(corpus(ROWS, SCHEMA)).collect())
        == EXPECTED_TEXT_COUNTS
    )


def test_deduplication_uses_partial_aggregation_and_is_order_independent(
    corpus, many_partitions
):
    deduplicated = apply_decisions(corpus(ROWS, SCHEMA))
    plan = physical_plan(deduplicated)
    rows = deduplicated.collect()
    assert "partial_min_by" in plan and "Window" not in plan
    assert Counter(row.text for row in rows) == EXPECTED_TEXT_COUNTS
    reversed_input_rows = apply_decisions(corpus(ROWS[::-1], SCHEMA)).collect()
    assert sorted(map(repr, reversed_input_rows)) == sorted(map(repr, rows))
