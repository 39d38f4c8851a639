"""All credentials in these tests are fake and grant no access."""

import random
import re
from hashlib import sha256

import pytest

from riskloom.llm.queries import secret_findings
from riskloom.llm.secret_scan import scan_secrets
from tests.support import physical_plan

SCHEMA = "doc_id bigint, text string, source string"
ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
PARTS = ["token", "API_KEY", "ſecret", ": ", "AKIA", "A1" * 8, "0f" * 6, *'=" \n😀é']


def find_spans_by_regex(text):
    spans = [
        (*match.span(), rule_index, kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [
        f"{kind}:{start}:{end}"
        for start, end, _, kind in sorted(spans, key=lambda s: (s[0], s[2]))
    ]


def test_spans_match_python_regex_reference(spark, corpus, out_dir):
    rng = random.Random(0)
    texts = [None, "", "token=token: abcdefg", "😀 passwd = 'hunter22' " * 3_000]
    texts += ["".join(rng.choices(PARTS, k=40)) for _ in range(400)]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    corpus([*rows, rows[3]], SCHEMA).write.parquet(f"{out_dir}/documents.parquet")
    results = secret_findings(spark, out_dir)
    assert not any(
        operator in physical_plan(results) for operator in ("Python", "Arrow", "Pandas")
    )
    results = results.collect()
    assert len(results) == len(rows) + 1
    for row in results:
        spans = find_spans_by_regex(texts[row.doc_id])
        assert (
            row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        ), row.doc_id
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("opaque")
        ] == spans
        assert list(row[1:4]) == [
            sum(s.startswith(rule[0]) for s in spans) for rule in RULES
        ]


def test_assignment_match_starts_at_keyword_and_secret_starts_at_value(
    spark, corpus, out_dir
):
    docs = corpus([(1, f"😀 Token = '{'0f' * 12}'", None)], SCHEMA)
    docs.write.parquet(f"{out_dir}/documents.parquet")
    assert secret_findings(spark, out_dir).first().spans == "assign:2:35,hex:11:35"
    offsets = [
        (f.kind, f.match_start, f.start, f.end)
        for f in scan_secrets(docs).first().findings
    ]
    assert offsets == [("assign", 2, 11, 35), ("hex", 11, 11, 35)]


@pytest.fixture(scope="module")
def findings(corpus):
    shared_token = "Zq8LmW2xTr5Kp9Vd3Hs7Bn"
    private_token = "Gh4Rt7Yu1Io0Pa2Sd5Fj8K"
    rows = [
        (i, f"see {shared_token} and secret: k3y-from-a-manual", f"owner{i}")
        for i in range(6)
    ]
    rows += [
        (i, f"{private_token} token={private_token}", "one owner")
        for i in range(100, 130)
    ]
    rows += [(None, "password = changeme1", None)] * 2
    return {
        row.doc_id: row.findings for row in scan_secrets(corpus(rows, SCHEMA)).collect()
    }


def summarize_findings(doc_findings):
    return [(f.kind, f.n_owners, f.n_repositories, f.verdict) for f in doc_findings]


def test_value_shared_by_many_owners_is_classified_as_example(findings):
    assert summarize_findings(findings[0]) == [("assign", 6, 6, "example")]


def test_single_owner_value_is_classified_as_live_even_without_keyword(findings):
    assert summarize_findings(findings[100]) == [
        ("opaque", 1, 30, "live"),
        ("assign", 1, 30, "live"),
    ]


def test_detects_placeholder_and_counts_duplicate_rows_once(findings):
    assert summarize_findings(findings[None]) == [("assign", 1, 1, "placeholder")]


def test_empty_input_returns_no_rows(corpus):
    assert scan_secrets(corpus([], SCHEMA)).collect() == []
