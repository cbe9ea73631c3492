"""Reference conversation repair that searches edit scripts by cost, then alphabetically."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import pairwise


def reference_faults(turns):
    """Return the fault type of each (role, text) turn, or None for a turn without one."""
    faults = []
    for index, (role, text) in enumerate(turns):
        if not (stripped := (text or "").strip(" \t\n\v\f\r")):
            faults.append("blank")
        elif (role, text) in turns[:index]:
            faults.append("duplicate")
        else:
            faults.append(None if stripped[-1] in ".!?" else "truncated")
    return faults


def reference_repair(turns):
    """Return the cost, edit script and resulting turns of the cheapest well-formed repair."""
    faults = reference_faults(turns)
    heap = [(0, "", (), 0)]
    visited = set()
    while True:
        cost, script, repaired, position = heapq.heappop(heap)
        initials = "".join(role[:1] or " " for role, _ in repaired)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, repaired
        if (position, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((position, initials))
        edits = [(3, "I", [(role, "")], 0) for role in ("user", "assistant")]
        if position < len(turns):
            (role, text), penalty = turns[position], 3 * (
                faults[position] == "truncated"
            )
            edits.append((4, "D", [], 1))
            if faults[position] in (None, "truncated"):
                edits.append((penalty, "K", [(role or "", text)], 1))
                edits += [
                    (3 + penalty, "R", [(new_role, text)], 1)
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, opcode, added, n_consumed in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    script + opcode,
                    (*repaired, *added),
                    position + n_consumed,
                ),
            )


def sort_turns(rows):
    """Sort (turn, role, text) rows in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_report(rows):
    """Compute the expected report for one conversation's (turn, role, text) rows."""
    turns = [row[1:] for row in sort_turns(rows)]
    turn_numbers = {row[0] for row in rows} - {None}
    initials = [(role or " ")[0] for role, _ in turns]
    cost, script, repaired = reference_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(reference_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        cost,
        script,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
