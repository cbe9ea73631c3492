"""Tests for replaying edits onto stored cells: shuffle volume and edge cases."""

from __future__ import annotations

import itertools
from datetime import datetime

from rollbook.operators.cells import replay_edits
from rollbook.plans.workbooks.store import CellStore
from tests.support import (
    assert_rows,
    get_shuffle_row_counts,
    crash_before_commit,
    table,
)

SHEET = {"school_id": 1, "school_year": 2014, "sheet": "A2", "cell_col": 1}
EDIT_COLUMNS = "cell_row write_id written_at write_mode amount"


def test_values_without_overwrites_are_shuffled_only_for_aggregation():
    stored = table(
        "stored_cells", "cell_row cell_value", [(n, 1) for n in range(1000)], **SHEET
    )
    rows = [(n, n, "2014-01-01", "add" if n % 2 else "set", 5) for n in range(100)]
    edits = table("cell_writes", EDIT_COLUMNS, rows, **SHEET)

    assert sum(get_shuffle_row_counts(replay_edits(stored, edits))) <= 1000 + 4 * 100
    assert (
        sum(get_shuffle_row_counts(replay_edits(stored, edits, may_repeat=False)))
        <= 1000 + 3 * 100
    )


def reference_replay(stored_values, edits):
    """Replay a cell in order; return its value, last overwrite time and ID, and last add time."""
    entries = [(None, None, True, True, value) for value in stored_values]
    entries += [
        (ts, write_id, False, mode == "set", amount)
        for write_id, ts, mode, amount in set(edits)
        if mode == "set" or amount is not None
    ]

    def sort_key(entry):
        return [(part is not None, part) for part in entry[:3]]

    last_set = max((entry for entry in entries if entry[3]), key=sort_key, default=None)
    effective = [
        entry
        for entry in entries
        if not last_set or sort_key(entry) >= sort_key(last_set)
    ]
    amounts = [entry[4] for entry in effective if entry[4] is not None]
    last_added_at = max(
        (ts for ts, _, _, is_set, _ in effective if ts and not is_set), default=None
    )
    return (
        sum(amounts) if amounts else None,
        *(last_set or (None, None))[:2],
        last_added_at,
    )


def test_replay_matches_reference_with_nulls_and_duplicates():
    write_keys = [
        (None, None),
        (1, None),
        (2, datetime(2014, 1, 2)),
        (None, datetime(2014, 1, 3)),
    ]
    operations = [("set", 100), ("set", None), ("add", 1), ("add", 10)]
    edit_pairs = itertools.product(
        [(*key, *op) for key in write_keys for op in operations], repeat=2
    )
    cases = list(itertools.product([[], [None], [1000], [1000, 1000]], edit_pairs))
    cases = dict(zip([None, *range(len(cases))], [*cases, ([7], [])], strict=True))
    stored = [(cell, value) for cell, (values, _) in cases.items() for value in values]
    edits = [
        (cell, *edit) for cell, (_, cell_edits) in cases.items() for edit in cell_edits
    ]

    replayed = replay_edits(
        table("stored_cells", "cell_row cell_value", stored, **SHEET),
        table("cell_writes", EDIT_COLUMNS, edits, **SHEET),
    )
    expected = [(cell, *reference_replay(*case)) for cell, case in cases.items()]
    columns = "cell_row cell_value last_written_at last_write_id last_added_at"
    assert_rows(replayed, columns, expected)


def test_retried_batch_with_late_overwrite_applies_additions_exactly_once(tmp_path):
    stored = table("stored_cells", "cell_row cell_value", [(1, 100)], **SHEET)
    first_batch = table(
        "cell_writes", EDIT_COLUMNS, [(1, 5, "2014-01-05", "add", 1)], **SHEET
    )
    late_edits = [(1, 3, "2014-01-03", "set", 50), (1, 6, "2014-01-06", "add", 2)]
    second_batch = table("cell_writes", EDIT_COLUMNS, late_edits, **SHEET)

    CellStore(str(tmp_path), stored).replay(first_batch, 0, may_repeat=False)
    with crash_before_commit("cells"):
        CellStore(str(tmp_path), stored).replay(second_batch, 1, may_repeat=False)
    CellStore(str(tmp_path), stored).replay(second_batch, 1, may_repeat=False)
    assert_rows(CellStore(str(tmp_path), stored).read(), "cell_value", [(53,)])
