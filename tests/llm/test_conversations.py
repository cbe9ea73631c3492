"""Test conversation repair against an exhaustive edit script search. All turns are synthetic."""

from __future__ import annotations

import random
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest

from rollbook.llm import conversations, role_order
from rollbook.llm.conversations import (
    repair_conversations,
    compute_repair_edits,
    build_repair_report,
)
from tests.llm.plain_repair import sort_turns, reference_repair, reference_report
from tests.llm.support import PROSE, make_df
from tests.support import assert_rows, collect_rows, override_settings

ROLES = ["user", "assistant"] * 3 + ["system", "tool", "admin", "User", "", None]
TEXTS = ["Yes.", "No!", "Why? \n", "So.", "é😀.", "and", "Hm.\xa0", "", " \t\v", None]


def make_turns_df(rows):
    schema = {
        "conv_id": pa.string(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    columns = zip(schema.items(), zip(*rows, strict=True), strict=True)
    return make_df(
        **{name: pa.array(values, dtype) for (name, dtype), values in columns}
    )


def test_short_sequences_get_first_minimum_cost_edit_script():
    for kinds in (
        "".join(kinds) for n in range(5) for kinds in product("suaoUA-", repeat=n)
    ):
        edits = list(role_order.cheapest_edits(kinds))
        edits += role_order.closing_edits(edits[-1].state) if edits else []
        texts = (
            "" if k == "-" else f"{n}{'.' * k.islower()}" for n, k in enumerate(kinds)
        )
        cost, edit_script, _ = reference_repair(
            list(zip(kinds.lower(), texts, strict=True))
        )
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == (
            cost,
            edit_script,
        )


def test_memory_scales_with_square_root_of_length():
    def measure_peak_memory(length):
        kinds = "".join(random.Random(1).choices("uaUo-", k=length))
        tracemalloc.start()
        assert sum(1 for _ in role_order.cheapest_edits(kinds)) >= length
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(32_000) < 6 * measure_peak_memory(2_000)


@pytest.mark.parametrize("part_turns", [1000, 2])
def test_malformed_conversation_repair_matches_brute_force(part_turns):
    rng = random.Random(12)
    turns_by_conv = {
        conv_id: [
            (rng.choice([None, *range(-1, 9)]), rng.choice(ROLES), rng.choice(TEXTS))
            for _ in range(rng.randint(1, 7))
        ]
        for conv_id in [None, *map(str, range(150))]
    }
    turns_by_conv["long texts"] = [
        (0, "user", PROSE * 9000),
        (1, "user", PROSE * 9000 + " Or"),
    ] * 2
    turns = make_turns_df(
        [(conv_id, *row) for conv_id, rows in turns_by_conv.items() for row in rows]
    )
    turns = turns.selectExpr(
        "*", "1 AS fault", "2 AS part", "3 AS conversation", "4 AS cost"
    )

    expected_report = [
        (conv_id, *reference_report(rows)) for conv_id, rows in turns_by_conv.items()
    ]
    assert_rows(build_repair_report(turns, part_turns), "*", expected_report)
    expected_turns = [
        (conv_id, index, *turn)
        for conv_id, rows in turns_by_conv.items()
        for index, turn in enumerate(
            reference_repair([row[1:] for row in sort_turns(rows)])[2]
        )
    ]
    assert_rows(
        repair_conversations(turns, part_turns),
        "conv_id turn role text",
        expected_turns,
    )


def test_edits_record_operation_for_each_turn():
    rows = [
        (0, "system", "Be brief."),
        (2, "assistant", "Hello"),
        (3, "assistant", "Hello"),
    ]
    assert_rows(
        compute_repair_edits(make_turns_df([("c", *row) for row in rows])).drop(
            "conv_id"
        ),
        "*",
        [
            (0, "K", 0, None, 0, "system", 0, "system", "Be brief."),
            (1, "I", 3, None, None, None, 1, "user", ""),
            (2, "K", 3, "truncated", 2, "assistant", 2, "assistant", "Hello"),
            (3, "D", 4, "duplicate", 3, "assistant", None, "assistant", "Hello"),
        ],
    )


def test_chunked_repair_of_skewed_conversation_matches_unchunked(spark, monkeypatch):
    rng = random.Random(5)
    rows = [
        ("hot", n // 2, rng.choice(ROLES), f"{rng.randrange(9000)}{rng.choice(TEXTS)}")
        for n in range(6000)
    ]
    turns = make_turns_df(rows + [("hot", 70, "user", "Again.")] * 4000)
    unchunked_report = collect_rows(build_repair_report(turns, part_turns=10_000))
    original_surroundings = conversations._surroundings
    chunk_sizes = []

    def surroundings_spy(chunks):
        chunk_sizes.extend(collect_rows(chunks, "part").values())
        return original_surroundings(chunks)

    monkeypatch.setattr(conversations, "_surroundings", surroundings_spy)
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_rows(build_repair_report(turns, part_turns=10)) == unchunked_report
        )
    assert max(chunk_sizes) == 100


def test_empty_input_returns_no_edits():
    assert (
        compute_repair_edits(
            make_turns_df([("c", 0, "user", "")]).where("false")
        ).collect()
        == []
    )
