"""Minimum-cost edits that make turns match the role order (system?, (user, assistant)+)?.

The role order is a four-state automaton. A backward dynamic programming pass computes the minimum
remaining cost from each state before each turn. These cost vectors are stored only at checkpoints
about sqrt(n) turns apart. The forward pass recomputes them one block at a time and picks an optimal
edit, one whose cost equals the drop in remaining cost. Ties break alphabetically by edit letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATION_COST = 3

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the expected next role and the state it transitions to.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

# Each turn is encoded as one character: its role's initial or OTHER_ROLE (uppercase if the turn is
# truncated), or UNUSABLE if it must be deleted.
INITIALS, OTHER_ROLE, UNUSABLE = "sua", "o", "-"

Costs = Sequence[float]


class Edit(NamedTuple):
    """An edit operation with its cost, resulting state and newly assigned role, if any."""

    letter: str
    cost: int
    state: int
    role: str | None = None


def _insertion_edit(state: int) -> Edit:
    return Edit(
        INSERT,
        EDIT_COSTS[INSERT],
        _STATE_AFTER_EXPECTED_ROLE[state],
        _EXPECTED_ROLE[state],
    )


def _candidate_edits(turn: str, state: int) -> list[Edit]:
    """Return the edits allowed for a turn in the given state, sorted by edit letter."""
    edits = [Edit(DELETE, EDIT_COSTS[DELETE], state), _insertion_edit(state)]
    if turn == UNUSABLE:
        return edits
    penalty = TRUNCATION_COST * turn.isupper()
    expected_role = _EXPECTED_ROLE[state]
    if turn.lower() == expected_role[0]:
        edits.append(Edit(KEEP, penalty, _STATE_AFTER_EXPECTED_ROLE[state]))
    elif turn.lower() == "s" and state == START:
        edits.append(Edit(KEEP, penalty, AFTER_SYSTEM))
    return [
        *edits,
        Edit(
            REROLE,
            EDIT_COSTS[REROLE] + penalty,
            _STATE_AFTER_EXPECTED_ROLE[state],
            expected_role,
        ),
    ]


_EDITS = {
    turn: [_candidate_edits(turn, state) for state in STATES]
    for initial in INITIALS + OTHER_ROLE + UNUSABLE
    for turn in (initial, initial.upper())
}


def closing_edits(state: int) -> list[Edit]:
    """Return the insertions needed to complete a conversation that ends in ``state``."""
    if state in (START, AFTER_ASSISTANT):
        return []
    return [_insertion_edit(state), *closing_edits(_STATE_AFTER_EXPECTED_ROLE[state])]


TERMINAL_COSTS = tuple(
    sum(edit.cost for edit in closing_edits(state)) for state in STATES
)


def cheapest_edits(
    turns: str, state: int = START, after: Costs = TERMINAL_COSTS
) -> Iterator[Edit]:
    """Yield the minimum-cost edits from ``state`` through the last turn.

    ``after`` holds the remaining cost from each state after the last turn.
    """
    block_size = math.isqrt(len(turns)) + 1
    block_starts = range(0, len(turns), block_size)
    checkpoints = [after]
    for start in reversed(block_starts[1:]):
        checkpoints.append(
            _costs_before(turns[start : start + block_size], checkpoints[-1])
        )
    for start in block_starts:
        block = turns[start : start + block_size]
        cost_stack = list(
            accumulate(reversed(block), _step_back, initial=checkpoints.pop())
        )
        for turn in block:
            before, edit = cost_stack.pop(), None
            while edit is None or edit.letter == INSERT:
                edit = _first_optimal_edit(
                    _EDITS[turn][state], before[state], before, cost_stack[-1]
                )
                state = edit.state
                yield edit


def transition_costs(turns: str) -> list[Costs]:
    """Return the minimum edit costs for ``turns``, indexed by [end state][start state]."""
    boundary_costs = (
        [0 if state == end else math.inf for state in STATES] for end in STATES
    )
    return [_costs_before(turns, after) for after in boundary_costs]


def compute_checkpoint_costs(cost_matrices: Sequence[Sequence[Costs]]) -> list[Costs]:
    """Compute the remaining costs after each conversation chunk from their ``transition_costs``."""

    def step_back(after: Costs, matrix: Sequence[Costs]) -> Costs:
        return [
            min(matrix[end][state] + after[end] for end in STATES) for state in STATES
        ]

    return list(
        accumulate(reversed(cost_matrices[1:]), step_back, initial=TERMINAL_COSTS)
    )[::-1]


def _first_optimal_edit(
    edits: Iterable[Edit], min_cost: float, before: Costs, after: Costs
) -> Edit:
    return next(
        edit
        for edit in edits
        if edit.cost + (before if edit.letter == INSERT else after)[edit.state]
        == min_cost
    )


def _costs_before(turns: str, after: Costs) -> Costs:
    return reduce(_step_back, reversed(turns), after)


def _step_back(after: Costs, turn: str) -> Costs:
    base_costs = [
        min([edit.cost + after[edit.state] for edit in edits if edit.letter != INSERT])
        for edits in _EDITS[turn]
    ]
    # Try at most two insertions: a third would cycle back to the state reached by the first.
    insert_cost = EDIT_COSTS[INSERT]
    return [
        min(
            base_costs[state],
            insert_cost + base_costs[next_state],
            2 * insert_cost + base_costs[_STATE_AFTER_EXPECTED_ROLE[next_state]],
        )
        for state, next_state in enumerate(_STATE_AFTER_EXPECTED_ROLE)
    ]
