"""Test operators under task retries: every input scan fails once after yielding its rows."""

import pytest
from pyspark import TaskContext

from riskloom.llm.decontamination import drop_contaminated, split_items
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.jaccard_join import find_near_duplicates
from riskloom.llm.mixing import assign_cyclic_weights, plan_mix
from riskloom.llm.passage_dedup import find_duplicate_passages
from riskloom.llm.secret_scan import scan_secrets
from tests.llm.corpus import generate_text

SHARED_TEXT = generate_text("shared", 120)
# The token is a fake credential.
ROWS = [
    (1, SHARED_TEXT, "a"),
    (2, SHARED_TEXT.upper(), "a"),
    (3, f"{SHARED_TEXT} two more", "b"),
    (4, f"{generate_text('own', 77)} token=Zq8vN2xLr5", "b"),
    (5, None, None),
]


@pytest.fixture(scope="module")
def docs(frame):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df = frame(ROWS, "doc_id bigint, text string, source string").coalesce(2)
    return df.mapInArrow(fail_once, df.schema)


def collect_sorted_by_id(df, *columns):
    return [tuple(row) for row in df.orderBy("doc_id").selectExpr(*columns).collect()]


def test_exact_duplicates_are_counted_once(docs):
    groups = collect_sorted_by_id(find_exact_duplicates(docs), "keep_id", "group_size")
    assert groups == [(2, 2), (2, 2), (3, 1), (4, 1), (5, 1)]


def test_near_duplicates_are_counted_once(docs):
    groups = collect_sorted_by_id(
        find_near_duplicates(docs), "component_id", "component_size"
    )
    assert groups == [(1, 3), (1, 3), (1, 3), (4, 1), (5, 1)]


def test_passages_are_reported_once(docs):
    passages = collect_sorted_by_id(
        find_duplicate_passages(docs), "doc_id", "start_word", "end_word"
    )
    assert passages == [(2, 0, 120), (3, 0, 120)]


def test_findings_are_attributed_to_the_correct_document(docs):
    assert collect_sorted_by_id(scan_secrets(docs), "size(findings)") == [
        (0,),
        (0,),
        (0,),
        (1,),
        (0,),
    ]


def test_source_sizes_are_counted_once(docs):
    sizes = collect_sorted_by_id(
        plan_mix(docs, assign_cyclic_weights(docs)), "size", "source_size"
    )
    assert sizes == [(120, 240), (120, 240), (122, 200), (78, 200), (0, 0)]


def test_uncontaminated_documents_are_returned_once(docs, frame):
    items = split_items(
        frame([(1, generate_text("own", 30))], "item_id bigint, text string")
    )
    assert collect_sorted_by_id(drop_contaminated(docs, items), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
