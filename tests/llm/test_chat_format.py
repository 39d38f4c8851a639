"""Tests for chat formatting. All chat turns are synthetic."""

import re
from itertools import product

import pytest

from riskloom.llm.chat_format import format_conversations
from riskloom.llm.kernels.roles import (
    END,
    START,
    RepairCosts,
    ConversationRepairer,
    Template,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}
VALID_ROLE_PATTERN = re.compile("s?(ua)+")


def brute_force_min_cost(roles: str, costs: RepairCosts) -> float:
    """Find the minimum repair cost by trying every relabel, insertion and merge for each turn."""
    insertions = ["", "u", "a", "ua"]
    prefix_costs = {"": 0.0}
    for role in roles:
        next_costs = {}
        for (prefix, cost), label in product(prefix_costs.items(), "sua"):
            cost += costs.relabel * (label != role)
            candidates = {
                prefix + inserted + label: cost + costs.insert * len(inserted)
                for inserted in insertions
            }
            if prefix.endswith(label):
                candidates[prefix] = cost + costs.merge
            for seq, seq_cost in candidates.items():
                if any(
                    VALID_ROLE_PATTERN.fullmatch(seq + suffix) for suffix in insertions
                ):
                    next_costs[seq] = min(seq_cost, next_costs.get(seq, seq_cost))
        prefix_costs = next_costs
    completions = [
        (seq, suffix)
        for seq, suffix in product(prefix_costs, insertions)
        if VALID_ROLE_PATTERN.fullmatch(seq + suffix)
    ]
    return min(
        prefix_costs[seq] + costs.insert * len(suffix) for seq, suffix in completions
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(9, 1, 4), RepairCosts(2, 7, 1)]
)
def test_short_conversations_get_min_cost_valid_repair(costs):
    repairer = ConversationRepairer(costs, Template("[{role}]", "|", "+"))
    for pattern in ("".join(p) for n in range(1, 5) for p in product(ROLES, repeat=n)):
        texts = [str(turn) for turn in range(len(pattern))]
        row = repairer.render([ROLES[role] for role in pattern], texts, START, END)
        assert row["repair_cost"] == brute_force_min_cost(pattern, costs), pattern
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row["roles"]))
        assert re.findall(r"\[(\w+)\][\d+]*\|", row["text"]) == row["roles"]
        assert re.findall(r"\d", row["text"]) == texts


def test_formats_edge_case_turns(corpus):
    long_text = "é😀 " * 200_000
    rows = [
        (1, 0, " System ", "be brief"),
        (1, 1, "user", "hi"),
        (1, 1, "user", "hi"),
        (1, 1, "user", "anyone?"),
        (1, None, None, "hello"),
        (2, 0, "user", None),
        (None, 5, "assistant", long_text),
    ]
    chats = {
        row.conv_id: row
        for row in format_conversations(corpus(rows, TURN_SCHEMA)).collect()
    }
    assert chats[1].text == (
        "<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>user\nanyone?\n\nhi<|im_end|>\n"
        "<|im_start|>assistant\nhello<|im_end|>\n"
    )
    assert (chats[1].n_turns, chats[1].n_merged, chats[1].n_relabelled) == (4, 1, 1)
    assert (chats[2].roles, chats[2].assistant_spans) == (["user", "assistant"], [])
    assert [chats[None].text[s.start : s.end] for s in chats[None].assistant_spans] == [
        long_text
    ]


def test_multipart_conversation_repair_is_globally_optimal(corpus):
    patterns = {1: "suuaa?uauuuasaaau?uasuuuu", None: "aaauuuaau", 3: "ua"}
    rows = [
        (c, i, ROLES[r], f"t{i}")
        for c, roles in patterns.items()
        for i, r in enumerate(roles)
    ]
    parts = (
        format_conversations(corpus(rows, TURN_SCHEMA), part_turns=4)
        .orderBy("part")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 4
    for conv_id, pattern in patterns.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in conv_parts)
        assert sum(part.repair_cost for part in conv_parts) == brute_force_min_cost(
            pattern, RepairCosts()
        )
        assert VALID_ROLE_PATTERN.fullmatch(
            re.sub(r"<\|im_start\|>(\w)[^<]*<\|im_end\|>\n", r"\1", text)
        )
        assert re.findall(r"t\d+", text) == [f"t{i}" for i in range(len(pattern))]


def test_empty_input_returns_no_rows(corpus):
    assert format_conversations(corpus([], TURN_SCHEMA)).collect() == []
