from collections import Counter
from hashlib import sha256

from pyspark.sql.functions import explode, lit, spark_partition_id, xxhash64

from riskloom.llm import bloom, queries, queries_sql
from riskloom.llm.bloom import BloomFilter
from riskloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import lowercase_ascii, generate_text
from tests.support import assert_same_rows, physical_plan, run_sql

LONG_TEXT = generate_text(0, 100_000)
ROWS = [
    *[(1, "Same Text"), (2, "same text"), (None, "SAME TEXT"), (3, "same  text")],
    *[
        (4, "Über"),
        (5, "über"),
        (6, "üBER"),
        (7, None),
        (8, ""),
        (9, "twice"),
        (9, "twice"),
    ],
    *[
        (10, LONG_TEXT),
        (11, LONG_TEXT),
        (12, LONG_TEXT + "!"),
        (None, "unnamed"),
        (None, "unnamed"),
    ],
    *[(doc_id, "flood") for doc_id in range(100, 400)],
]


def same(left, right):
    return len(left or "") == len(right or "") and lowercase_ascii(
        left
    ) == lowercase_ascii(right)


def test_duplicate_groups_match_brute_force(corpus):
    result = find_exact_duplicates(corpus(ROWS))
    assert not any(
        node in physical_plan(result) for node in ("Python", "Arrow", "Pandas")
    )
    expected = Counter()
    for doc_id, text in ROWS:
        group_ids = [
            other_id for other_id, other_text in ROWS if same(other_text, text)
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected[
            doc_id,
            keep_id,
            len(group_ids),
            sha256(lowercase_ascii(text).encode()).hexdigest(),
        ] += 1
    rows = result.collect()
    assert (
        Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows)
        == expected
    )
    retained_keys = [(row.doc_id, row.text_sha256) for row in rows if row.kept]
    assert Counter(retained_keys) == Counter(
        {(row.keep_id, row.text_sha256) for row in rows}
    )


def test_keeps_one_row_per_text_and_preserves_columns(corpus):
    docs = corpus(ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    id_counts = Counter(row.doc_id for row in deduplicated.collect())
    assert id_counts == Counter([2, 3, 4, 6, 8, 9, 11, 12, None, 399])


def test_hot_key_is_spread_across_partitions(spark, many_partitions):
    skewed_docs = spark.range(8_000).selectExpr(
        "CAST(NULL AS BIGINT) AS doc_id", "'flood' AS text"
    )
    rows = (
        find_exact_duplicates(skewed_docs)
        .select("*", spark_partition_id().alias("task"))
        .collect()
    )
    assert [row.group_size for row in rows] == [8_000] * 8_000
    assert sum(row.kept for row in rows) == 1
    assert max(Counter(row.task for row in rows).values()) < 5_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    counts = {1: 2, 2: 3, 3: 15, 4: 16, 5: 17, 6: 200} | dict.fromkeys(range(7, 500), 2)
    duplicate_ids = explode(lit([-key for key, n in counts.items() for _ in range(n)]))
    df = spark.range(20_000).union(spark.range(1).select(duplicate_ids))
    candidates, non_candidates = BloomFilter.of_repeated(df, xxhash64("id")).split(
        df, xxhash64("id")
    )
    assert "hashpartitioning" not in physical_plan(non_candidates)
    candidate_ids = {row.id for row in candidates.collect()}
    assert candidate_ids >= {-key for key in counts}
    assert len(candidate_ids) - len(counts) < 0.02 * 20_000


def test_saturated_bloom_filter_does_not_change_result(spark, small_data, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    expected = run_sql(queries_sql.EXACT_DUPLICATES_SQL, small_data)
    assert_same_rows(queries.exact_duplicates(spark, small_data), expected)


def test_empty_input_returns_no_groups(corpus):
    assert find_exact_duplicates(corpus([])).collect() == []
