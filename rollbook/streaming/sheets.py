"""Streaming writers for questionnaire counts and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rollbook.functions.text import all_not_null
from rollbook.operators.cells import CELL_KEY, IS_ADD, IS_SET
from rollbook.operators.counting import count_by
from rollbook.operators.groups import max_row_per_group
from rollbook.plans.questionnaire import layout, records
from rollbook.plans.questionnaire.reports import build_report
from rollbook.plans.register.records import get_sector_records
from rollbook.plans.workbooks.store import CellStore
from rollbook.sources.feeds import Feed
from rollbook.streaming.batches import (
    add_to_counts,
    get_counts_table,
    build_foreach_batch_writer,
    build_counts_writer,
)


def build_students_by_sector_writer(enrolment: Feed, folder: str) -> DataStreamWriter:
    """Build a writer for sheet A2's counts across all years. State is 24 counters per year."""
    counts = count_by(
        get_sector_records(enrolment.rows()), "school_year", "level", "sector", "sex"
    )
    return build_counts_writer(enrolment, counts, folder)


def build_teachers_by_sector_writer(
    assignments: Feed, staff: DataFrame, schools: DataFrame, folder: str
) -> DataStreamWriter:
    """Build a writer for sheet A10's counts across all years, using static staff and school tables.

    Each micro-batch is aggregated before the join, which a streaming join would not allow.
    """
    sheet = layout.TEACHERS_BY_SECTOR
    group_keys = ["school_year", sheet.heading, *sheet.dimensions]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = build_report(
            records.teachers(batch_df, staff, schools), sheet
        ).counts()
        table = get_counts_table(batch_df.sparkSession, folder)
        add_to_counts(table, counts.select(*group_keys, "n"), group_keys, batch_id)

    required_columns = ("staff_id", "school_id", "school_year", "class_code")
    valid_assignments = (
        assignments.rows()
        .select(*required_columns)
        .where(all_not_null(*required_columns))
    )
    return build_foreach_batch_writer(
        assignments, valid_assignments, folder, process_batch
    )


def build_cell_store_writer(
    edits: Feed, stored_cells: DataFrame, folder: str
) -> DataStreamWriter:
    """Build a writer that applies overwrites and increments in order to a copy of the stored cells.

    The state store holds the latest overwrite per cell and the id of each increment, so a hot cell
    does not skew the state. Each micro-batch contains the latest overwrites for the cells it
    touches, plus the increments that have not been delivered before.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        CellStore(folder, stored_cells).replay(batch_df, batch_id, may_repeat=False)

    edits_df = edits.rows()
    overwrites = max_row_per_group(
        edits_df.where(IS_SET), CELL_KEY, ["written_at", "write_id"]
    )
    increments = edits_df.where(IS_ADD).dropDuplicates(["write_id"])
    deduplicated_edits = overwrites.drop("n_rows").unionByName(increments)
    return build_foreach_batch_writer(
        edits, deduplicated_edits, folder, process_batch
    ).outputMode("update")
