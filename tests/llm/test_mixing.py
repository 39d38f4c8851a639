from collections import Counter, defaultdict

import pytest

from riskloom.llm import mixing
from riskloom.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    water_fill,
)
from tests.llm.corpus import tokenize
from tests.support import physical_plan

SCHEMA = "doc_id bigint, text string, source string"
COUNTS = {"Z": 1_500, "a": 3, "b": 40, "c": 200, "é": 700, None: 90}
ROWS = [
    (10_000 * source_index + i, "w\t" * (1 + i * 7 % 60), source)
    for source_index, (source, count) in enumerate(COUNTS.items())
    for i in range(count)
]
ROWS += [(-1, None, "void"), (-2, " ", "void"), (None, "a b c", "a"), ROWS[1_510]]
ROWS += [(-3, "long " * 50_000, "Z")]
WEIGHTS = {"Z": 1, "a": 2, "b": 3, "c": 1, "void": 2, "é": 3, None: 1}


def reference_target_sizes(sizes):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def weights(corpus):
    return assign_cyclic_weights(corpus(ROWS, SCHEMA))


@pytest.fixture(scope="module")
def plan(corpus, weights):
    mix_plan = plan_mix(corpus(ROWS, SCHEMA), weights)
    assert not any(
        node in physical_plan(mix_plan) for node in ("Python", "Arrow", "Pandas")
    )
    return mix_plan.collect()


def test_weights_cycle_in_code_point_order_with_null_last(corpus, many_partitions):
    assert dict(assign_cyclic_weights(corpus(ROWS, SCHEMA)).collect()) == WEIGHTS


def test_sampled_sizes_are_within_half_a_document_of_capped_targets(plan):
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (doc_id, len(tokenize(text))) for doc_id, text, _ in ROWS
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_target_sizes(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) <= min(
            3, min(row.copies for row in rows) + 1
        )


def test_mix_matches_plan_with_shuffle_join_and_reversed_input(
    corpus, weights, plan, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    docs = corpus(ROWS[::-1], SCHEMA)
    mixed = mix_sources(docs, weights)
    assert mixed.columns == [*docs.columns, "epoch"]
    expected = Counter(
        (row.doc_id, epoch) for row in plan for epoch in range(row.copies)
    )
    assert Counter((row.doc_id, row.epoch) for row in mixed.collect()) == expected


def test_targets_are_capped_when_budget_exceeds_capacity(frame):
    sources = frame(
        [(10, 1.0), (50, 4.0), (70, 0.0)], "source_size bigint, weight double"
    )
    assert [
        row.target for row in water_fill(sources, MixConfig(budget=9)).collect()
    ] == [30, 150, 0]


def test_empty_input_returns_empty_plan(corpus, weights):
    assert plan_mix(corpus([], SCHEMA), weights).collect() == []
