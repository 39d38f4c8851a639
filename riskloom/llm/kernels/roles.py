"""Conversation repair and rendering using minimum-cost paths through a role state machine."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

STATES = ("start", "system", "user", "assistant", "end")
START, SYSTEM, USER, ASSISTANT, END = range(len(STATES))
# An optional system message, then alternating user and assistant turns, ending with the assistant.
VALID_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, END),
}


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous one, inserting an empty message, and relabelling."""

    merge: float = 3.0
    insert: float = 4.0
    relabel: float = 5.0


@dataclass(frozen=True)
class Template:
    """Chat template: message header, footer, and separator for merged turns. Defaults to ChatML."""

    header: str = "<|im_start|>{role}\n"
    footer: str = "<|im_end|>\n"
    separator: str = "\n\n"


def min_plus_product(cost_matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum cost between each pair of states across a sequence of cost matrices."""
    return reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
    )


def find_min_cost_path(
    cost_matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> list[int]:
    """Return the minimum-cost (Viterbi) path between two states, including both endpoints."""
    costs = np.where(np.arange(len(STATES)) == start_state, 0.0, np.inf)
    backpointers = []
    for matrix in cost_matrices:
        totals = costs[:, None] + matrix
        backpointers.append(totals.argmin(axis=0))
        costs = totals.min(axis=0)
    path = [end_state]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _find_filler_roles(state: int, target: int) -> tuple[int, ...] | None:
    """Return the fewest roles to insert to make a transition valid, or ``None`` if impossible."""
    paths = [(state,)]
    for _ in STATES:
        paths = [
            (*path, next_state)
            for path in paths
            for next_state in VALID_TRANSITIONS.get(path[-1], ())
        ]
        for path in paths:
            if path[-1] == target:
                return path[1:-1]
    return None


@dataclass(frozen=True)
class ConversationRepairer:
    """Repairs and renders sequences of conversation turns."""

    costs: RepairCosts
    template: Template

    @cached_property
    def _bridges(self) -> dict[tuple[int, int], tuple[int, ...]]:
        """Roles of the empty messages to insert for each transition that is cheapest unmerged."""
        states = range(len(STATES))
        return {
            (state, target): fillers
            for state in states
            for target in states
            if (fillers := _find_filler_roles(state, target)) is not None
            and (state != target or len(fillers) * self.costs.insert < self.costs.merge)
        }

    @cached_property
    def _step_costs(self) -> np.ndarray:
        costs = np.where(np.eye(len(STATES), dtype=bool), self.costs.merge, np.inf)
        for transition, fillers in self._bridges.items():
            costs[transition] = len(fillers) * self.costs.insert
        return costs

    def steps(self, roles: Sequence[str | None]) -> np.ndarray:
        """Return a cost matrix per turn, plus a final one to continue or end the conversation."""
        is_relabelled = np.array([[name != role for name in STATES] for role in roles])
        label_costs = np.where(is_relabelled, float(self.costs.relabel), 0.0)
        label_costs[:, [START, END]] = np.inf
        final_costs = np.where(np.eye(len(STATES), dtype=bool), 0.0, np.inf)
        final_costs[:END, END] = self._step_costs[:END, END]
        return np.concatenate(
            [self._step_costs + label_costs[:, None, :], final_costs[None]]
        )

    def render(
        self,
        roles: Sequence[str],
        texts: Sequence[str],
        start_state: int,
        end_state: int,
    ) -> dict:
        """Render the turns using the minimum-cost repair from ``start_state`` to ``end_state``."""
        template = self.template
        path = find_min_cost_path(self.steps(roles), start_state, end_state)
        contents = [*texts, ""] if end_state == END else texts
        parts = []
        length = 0
        output_roles = []
        spans = []
        n_merged = 0
        n_inserted = 0
        for state, target, content in zip(path, path[1:], contents):
            fillers = self._bridges.get((state, target))
            if fillers is None:
                prefix = template.separator
                n_merged += 1
            else:
                names = [STATES[role] for role in (*fillers, target) if role != END]
                headers = [template.header.replace("{role}", name) for name in names]
                left_pad = [""] * (state != START)
                right_pad = [""] * (target == END)
                prefix = template.footer.join(left_pad + headers + right_pad)
                output_roles += names
                n_inserted += len(fillers)
            parts += [prefix, content]
            length += len(prefix) + len(content)
            if target == ASSISTANT and content:
                spans.append({"start": length - len(content), "end": length})
        n_relabelled = sum(
            STATES[state] != role for state, role in zip(path[1:], roles)
        )
        unit_costs = self.costs.merge, self.costs.insert, self.costs.relabel
        return {
            "text": "".join(parts),
            "roles": output_roles,
            "assistant_spans": spans,
            "n_turns": len(roles),
            "n_merged": n_merged,
            "n_inserted": n_inserted,
            "n_relabelled": n_relabelled,
            "repair_cost": float(
                np.dot(unit_costs, (n_merged, n_inserted, n_relabelled))
            ),
        }
