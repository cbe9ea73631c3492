"""Detect faults in conversations and repair them with minimum-cost edits.

A conversation is valid if it is empty, or if, after at most one system turn, user and assistant
turns alternate, starting with the user and ending with the assistant. Roles are matched by initial.
A turn gets the first fault that applies: ``blank`` if it has only ASCII whitespace, ``duplicate``
if its role and text appeared earlier, or ``truncated`` if it does not end in one of ``.!?``. Blank
and duplicate turns are always deleted. ``role_order`` defines the edits and their costs.

All functions take turns with ``conv_id``, ``turn``, ``role`` and ``text``, ignore other columns,
and return no rows for empty input. Turns are ordered by number, role and text, nulls first. Null
text is blank, a null role is unknown, null ids form one conversation, and a repeated row is a
duplicate. There is no length limit on texts or conversations.

Long conversations are split into chunks that separate tasks repair. Only a fixed-size summary per
chunk is aggregated, from which each chunk's trailing checkpoint costs and entry state are derived.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import string_literal, string_array
from rollbook.llm import role_order
from rollbook.llm.batches import map_rows, make_row_udf
from rollbook.llm.role_order import DELETE, INITIALS, INSERT, OTHER_ROLE, UNUSABLE
from rollbook.llm.rows import join_lookup, stage_with_row_ids
from rollbook.llm.words import WHITE_SPACE
from rollbook.operators.counting import count_by
from rollbook.operators.joins import join_group_totals
from rollbook.sources.workspace import stage

# Maximum turns per chunk, raised to the square root of the conversation length if that is larger.
TURNS_PER_CHUNK = 1_000
FAULTS = ("blank", "duplicate", "truncated")

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_LONG_MAX = 2**63 - 1
_EDIT_SCHEMA = (
    "step BIGINT, edit STRING, cost BIGINT, fault STRING, old_turn BIGINT, old_role STRING, "
    "turn BIGINT, role STRING, text STRING"
)
_REPORT_SCHEMA = (
    "gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, "
    "audit STRING, repaired_sha256 STRING"
)
_PROGRESS_SCHEMA = "ARRAY<STRUCT<state: INT, n_steps: BIGINT, n_kept: BIGINT>>"
_INITIAL_PROGRESS = {"state": role_order.START, "n_steps": 0, "n_kept": 0}
_SINGLE_CHUNK_CONTEXT = {
    "before": _INITIAL_PROGRESS,
    "after": role_order.TERMINAL_COSTS,
    "is_last": True,
}


def repair_conversations(
    turns: DataFrame, part_turns: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Return the repaired turns, renumbered from 0, each with the ``edit`` that produced it."""
    repaired = compute_repair_edits(turns, part_turns).where(F.col("edit") != DELETE)
    return repaired.select("conv_id", "turn", "role", "text", "edit")


def compute_repair_edits(
    turns: DataFrame, part_turns: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Return one row per repair ``step``, with its ``edit`` (D, I, K or R), ``cost`` and turn.

    ``fault``, ``old_turn`` and ``old_role`` are null for insertions, and ``turn`` for deletions.
    Cost ties between repairs are broken by the ASCII order of their edit codes.
    """
    return reduce(DataFrame.union, _compute_edits(turns, part_turns))


def build_repair_report(
    turns: DataFrame, part_turns: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Return one row per conversation, with its fault counts and repair ``cost``.

    ``gaps`` counts missing turn numbers between the minimum and maximum, and ``illegal`` counts
    invalid role transitions between adjacent turns. ``audit`` concatenates the edit codes, and
    ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines. The digest cannot be
    computed in parallel, so each conversation streams through one task, using one byte per edit.
    """
    short_edits, *chunked_edits = _compute_edits(turns, part_turns)
    regrouped = (
        _repartition_and_sort(edits, ["conv_id"], "step") for edits in chunked_edits
    )
    schema = _schema_with_conv_id(turns, _REPORT_SCHEMA)
    return reduce(
        DataFrame.union,
        (map_rows(df, _iter_reports, schema) for df in (short_edits, *regrouped)),
    )


def _compute_edits(turns: DataFrame, part_turns: int) -> list[DataFrame]:
    """Return edits for short conversations (co-located and sorted), then for long ones, if any."""
    schema = _schema_with_conv_id(turns, _EDIT_SCHEMA)
    turns = turns.selectExpr(
        "conv_id",
        "CAST(turn AS BIGINT)",
        "CAST(role AS STRING)",
        "CAST(text AS STRING)",
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.withColumn("conversation", F.struct("conv_id"))
    long_conversations = stage(
        count_by(keyed, "conversation").where(f"n > {part_turns}"), "long-conversations"
    )
    if long_conversations.isEmpty():
        return [map_rows(_prepare_whole_conversations(turns), _repair_chunks, schema)]
    short_conv_turns = join_lookup(
        keyed, long_conversations, ["conversation"], "anti"
    ).drop("conversation")
    chunks = _parts(
        stage_with_row_ids(
            join_lookup(keyed, long_conversations, ["conversation"]), "long-turns"
        ),
        part_turns,
    )
    sorted_chunks = _repartition_and_sort(
        chunks.join(_surroundings(chunks), "part"), ["part"], "place"
    )
    return [
        map_rows(df, _repair_chunks, schema)
        for df in (_prepare_whole_conversations(short_conv_turns), sorted_chunks)
    ]


def _prepare_whole_conversations(turns: DataFrame) -> DataFrame:
    is_first = "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) = 1"
    flagged = _with_faults(
        turns.repartition("conv_id").selectExpr("*", f"{is_first} AS is_first")
    )
    return flagged.sortWithinPartitions(
        "conv_id", "turn", "role", "text", F.desc("is_first")
    )


def _parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn of a long conversation a chunk id (``part``) and a sort key (``place``)."""
    keyed = turns.withColumn(
        "said", F.expr("struct(conv_id, role, unhex(sha2(text, 256)) AS text)")
    )
    first_row_agg = {"first_row": "min(struct(turn, row_id)).row_id"}
    with_first_row = join_group_totals(
        keyed, ["said"], first_row_agg, "true", scatter_by="row_id"
    )
    sort_cols = ("conv_id", "turn", "role", "text", "row_id")
    chunk_size = f"greatest({part_turns}, CAST(sqrt(n) AS BIGINT))"
    chunks = (
        _with_faults(with_first_row.selectExpr("*", "row_id = first_row AS is_first"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn(
            "part", F.expr(f"struct(conv_id, place DIV {chunk_size} AS number)")
        )
    )
    return stage(
        chunks.select(*sort_cols[:-1], "fault", "kind", "place", "part"), "parts"
    )


def _with_faults(turns: DataFrame) -> DataFrame:
    """Add each turn's ``fault`` and ``kind``, the one-character code used by ``role_order``."""
    last_char = f"right(trim(TRAILING {string_literal(WHITE_SPACE.decode())} FROM nvl(text, '')), 1)"
    fault_expr = """CASE WHEN last = '' THEN 'blank' WHEN NOT is_first THEN 'duplicate'
        WHEN last NOT IN ('.', '!', '?') THEN 'truncated' END"""
    is_known_role = f"array_contains({string_array(INITIALS)}, left(role, 1))"
    initial = f"IF({is_known_role}, left(role, 1), '{OTHER_ROLE}')"
    kind_expr = f"""CASE WHEN fault IS NULL THEN {initial} WHEN fault = 'truncated' THEN upper({initial})
        ELSE '{UNUSABLE}' END"""
    flagged = turns.selectExpr("*", f"{last_char} AS last").selectExpr(
        "*", f"{fault_expr} AS fault"
    )
    return flagged.selectExpr("* EXCEPT (last)", f"{kind_expr} AS kind")


def _surroundings(turns: DataFrame) -> DataFrame:
    """Compute each chunk's context: progress ``before`` it, costs ``after`` it and ``is_last``."""

    def scan_chunks(
        chunks: DataFrame, summary: Column, scan_udf: Callable[[Column], Column]
    ) -> DataFrame:
        """Scan each conversation's ordered chunk summaries to produce one ``value`` per chunk."""
        sorted_summaries = F.sort_array(
            F.collect_list(F.struct("part", "summary"))
        ).alias("parts")
        grouped = chunks.select("part", summary.alias("summary")).groupBy(
            "part.conv_id"
        )
        scanned = grouped.agg(sorted_summaries).select(
            "parts.part", scan_udf("parts.summary").alias("value")
        )
        return scanned.selectExpr(
            "inline(arrays_zip(part, value))", "array_max(part) AS last"
        )

    kinds_expr = (
        "array_join(sort_array(collect_list(struct(place, kind))).kind, '') AS kinds"
    )
    chunks = stage(turns.groupBy("part").agg(F.expr(kinds_expr)), "kinds")
    transition_costs = make_row_udf(
        role_order.transition_costs, "ARRAY<ARRAY<DOUBLE>>"
    )("kinds")
    backward_pass_udf = make_row_udf(
        role_order.compute_checkpoint_costs, "ARRAY<ARRAY<DOUBLE>>"
    )
    checkpoints = scan_chunks(chunks, transition_costs, backward_pass_udf).selectExpr(
        "part", "value AS after"
    )
    chunks = stage(chunks.join(checkpoints, "part"), "checkpoints")
    transitions = make_row_udf(_compute_chunk_transitions, _PROGRESS_SCHEMA)(
        "kinds", "after"
    )
    entry_states = scan_chunks(
        chunks, transitions, make_row_udf(_accumulate_progress, _PROGRESS_SCHEMA)
    )
    return chunks.join(entry_states, "part").selectExpr(
        "part", "struct(value AS before, after, part = last AS is_last) AS surroundings"
    )


def _compute_chunk_transitions(kinds: str, after: role_order.Costs) -> list[dict]:
    """Return a chunk's exit state, edit count and output turn count for each entry state."""
    edit_paths = (
        list(role_order.cheapest_edits(kinds, state, after))
        for state in role_order.STATES
    )
    return [
        {
            "state": edits[-1].state,
            "n_steps": len(edits),
            "n_kept": sum(edit.letter != DELETE for edit in edits),
        }
        for edits in edit_paths
    ]


def _accumulate_progress(transitions: list[list[dict]]) -> list[dict]:
    progress = [_INITIAL_PROGRESS]
    for by_state in transitions[:-1]:
        current = progress[-1]
        transition = by_state[current["state"]]
        progress.append(
            {
                **transition,
                **{
                    key: current[key] + transition[key] for key in ("n_steps", "n_kept")
                },
            }
        )
    return progress


def _repair_chunks(turns: Iterator[dict]) -> Iterator[dict]:
    for _, chunk in groupby(turns, lambda turn: (turn["conv_id"], turn.get("part"))):
        yield from _repair_chunk(list(chunk))


def _repair_chunk(turns: list[dict]) -> Iterator[dict]:
    context = turns[0].get("surroundings", _SINGLE_CHUNK_CONTEXT)
    kinds = "".join(turn["kind"] for turn in turns)
    progress = context["before"]
    edits = list(role_order.cheapest_edits(kinds, progress["state"], context["after"]))
    if context["is_last"]:
        edits += role_order.closing_edits(edits[-1].state)
    remaining_turns = iter(turns)
    n_kept = progress["n_kept"]
    for step, edit in enumerate(edits, progress["n_steps"]):
        original = {"text": ""} if edit.letter == INSERT else next(remaining_turns)
        yield {
            "conv_id": turns[0]["conv_id"],
            "step": step,
            "edit": edit.letter,
            "cost": edit.cost,
            "fault": original.get("fault"),
            "old_turn": original.get("turn"),
            "old_role": original.get("role"),
            "turn": None if edit.letter == DELETE else n_kept,
            "role": edit.role or original["role"],
            "text": original["text"],
        }
        n_kept += edit.letter != DELETE


def _iter_reports(edits: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_edits in groupby(edits, itemgetter("conv_id")):
        yield {"conv_id": conv_id, **_summarise_edits(conv_edits)}


def _summarise_edits(edits: Iterable[dict]) -> dict:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = prev_initial = None
    for edit in edits:
        audit += edit["edit"].encode()
        counts["cost"] += edit["cost"]
        counts[edit["fault"]] += 1
        if edit["edit"] != DELETE:
            digest.update(
                b"\n" * bool(edit["turn"]) + f"{edit['role']}:{edit['text']}".encode()
            )
        if edit["edit"] != INSERT:
            initial = (edit["old_role"] or " ")[0]
            if prev_initial is not None:
                counts["illegal"] += (
                    prev_initial + initial not in _VALID_ROLE_TRANSITIONS
                )
            if prev_turn is not None:
                counts["gaps"] += max(edit["old_turn"] - prev_turn - 1, 0)
            prev_turn = edit["old_turn"]
            prev_initial = initial
    return {
        **{
            name: min(counts[name], _LONG_MAX)
            for name in ("gaps", *FAULTS, "illegal", "cost")
        },
        "audit": audit.decode(),
        "repaired_sha256": digest.hexdigest(),
    }


def _repartition_and_sort(df: DataFrame, keys: list[str], sort_col: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, sort_col)


def _schema_with_conv_id(turns: DataFrame, schema: str) -> str:
    return f"conv_id {turns.select('conv_id').dtypes[0][1]}, {schema}"
