"""Merge edits into a table of questionnaire cells.

An edit has a ``write_id``, a ``written_at``, a cell key, a ``write_mode`` and an ``amount``.
Edits with the same id are duplicates. Edits are applied in order of timestamp and then id,
regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import Sql
from rollbook.operators.groups import max_row_per_group, with_group_totals

CELL_KEY = ("school_id", "school_year", "sheet", "cell_row", "cell_col")

IS_SET: Sql = "write_mode = 'set'"
IS_ADD: Sql = "write_mode = 'add' AND amount IS NOT NULL"
IS_EDIT: Sql = f"({IS_SET}) OR ({IS_ADD})"

_HAS_WRITE_ORDER: Sql = "(last_written_at IS NOT NULL OR last_write_id IS NOT NULL)"
# A stored value that no edit has overwritten yet.
_IS_INITIAL_VALUE: Sql = f"(is_stored AND NOT {_HAS_WRITE_ORDER})"


def set_cells(
    cells: DataFrame, edits: DataFrame, key: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Upsert overwrite edits with last-write-wins semantics. A null amount clears the cell.

    The latest write is recorded in ``last_written_at`` and ``last_write_id``, so subsequent merges
    ignore duplicate edits and older edits that arrive late.
    """
    overwrites = edits.where(IS_SET).selectExpr(
        *key,
        "amount AS cell_value",
        "written_at AS last_written_at",
        "write_id AS last_write_id",
    )
    versions = overwrites.unionByName(cells, allowMissingColumns=True)
    return max_row_per_group(versions, key, ["last_written_at", "last_write_id"]).drop(
        "n_rows"
    )


def newer_overwrites(
    cells: DataFrame, edits: DataFrame, key: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Return each cell's latest overwrite, joined to the cell, if newer than the stored write."""
    latest = max_row_per_group(
        edits.where(IS_SET), key, ["written_at", "write_id"]
    ).drop("n_rows")
    stored = "struct(last_written_at AS written_at, last_write_id AS write_id)"
    return latest.join(cells, list(key), "left").where(
        f"struct(written_at, write_id) > {stored}"
    )


def add_to_cells(
    cells: DataFrame, edits: DataFrame, key: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Apply deduplicated additive edits and increment ``n_writes``. An empty cell counts as 0."""
    additions = edits.where(IS_ADD).select(*key, "amount", "write_id").distinct()
    return (
        additions.selectExpr(*key, "amount AS cell_value", "1L AS n_writes")
        .unionByName(cells, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.expr("sum(cell_value) AS cell_value"),
            F.expr("nvl(sum(n_writes), 0) AS n_writes"),
        )
    )


def replay_edits(
    cells: DataFrame,
    edits: DataFrame,
    key: Sequence[str] = CELL_KEY,
    may_repeat: bool = True,
) -> DataFrame:
    """Apply overwrite and additive edits in write order.

    The edits need no sorting: a cell's value is its latest overwrite plus all later additions. The
    result records that overwrite as ``set_cells`` does, and the timestamp of the latest addition in
    ``last_added_at``. In a subsequent merge, the stored value represents its overwrite and the
    additions already applied. These must be replayed only if a newer overwrite predates them.

    A stored value that was never overwritten precedes the edits, so it is excluded from the search
    for the latest overwrite and is shuffled only for the sum. If the edits are already
    deduplicated, set ``may_repeat`` to false to save another shuffle.
    """
    new_entries = edits.where(IS_EDIT).selectExpr(
        *key,
        "amount AS cell_value",
        "written_at AS last_written_at",
        "write_id AS last_write_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS last_added_at",
        f"{IS_SET} AS is_set",
        "false AS is_stored",
    )
    if may_repeat:
        new_entries = new_entries.distinct()
    stored = cells.selectExpr("*", "true AS is_set", "true AS is_stored")
    entries = new_entries.unionByName(stored, allowMissingColumns=True)
    initial = entries.where(_IS_INITIAL_VALUE)
    writes = entries.where(f"NOT {_IS_INITIAL_VALUE}")
    write_order = "struct(last_written_at, last_write_id, is_stored)"
    effective_writes = (
        with_group_totals(
            writes, key, {"last_set": f"max(IF(is_set, {write_order}, NULL))"}
        )
        .where(f"last_set IS NULL OR {write_order} >= last_set")
        .withColumn(
            "last_added_at", F.expr("IF(is_set, last_added_at, last_written_at)")
        )
        .drop("last_set")
    )
    return _aggregate_cell_entries(effective_writes.unionByName(initial), key)


def _aggregate_cell_entries(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum each cell's effective writes, plus its initial value unless that was overwritten."""
    sums = entries.groupBy(*key).agg(
        F.expr("max(last_written_at) FILTER (WHERE is_set) AS last_written_at"),
        F.expr("max(last_write_id) FILTER (WHERE is_set) AS last_write_id"),
        F.expr(f"sum(cell_value) FILTER (WHERE {_HAS_WRITE_ORDER}) AS edited"),
        F.expr(f"max(last_added_at) FILTER (WHERE {_HAS_WRITE_ORDER}) AS added_at"),
        F.expr(f"sum(cell_value) FILTER (WHERE {_IS_INITIAL_VALUE}) AS opening"),
        F.expr(
            f"max(last_added_at) FILTER (WHERE {_IS_INITIAL_VALUE}) AS opening_added_at"
        ),
        # Edits with no timestamp or id sort before the initial value, so only count if it is absent.
        F.expr(
            f"sum(cell_value) FILTER (WHERE NOT (is_stored OR {_HAS_WRITE_ORDER})) AS undated"
        ),
        F.expr("bool_or(is_stored) AS is_stored"),
    )
    base = f"CASE WHEN {_HAS_WRITE_ORDER} THEN NULL WHEN is_stored THEN opening ELSE undated END"
    return sums.selectExpr(
        *key,
        f"coalesce({base} + edited, edited, {base}) AS cell_value",
        "last_written_at",
        "last_write_id",
        f"IF({_HAS_WRITE_ORDER}, added_at, greatest(added_at, opening_added_at)) AS last_added_at",
    )
