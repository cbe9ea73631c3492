"""Incremental jobs that process the data that has arrived since their last run on the same target.

Each job returns the current contents of its output table. To run continuously, start the job's
writer with your own trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.defaults import SUBMITTED_AT
from rollbook.plans.register import history
from rollbook.plans.workbooks.store import CellStore
from rollbook.session import clone_session
from rollbook.sources.feeds import Feed
from rollbook.sources.tables import read_table, read_tables
from rollbook.sources.workspace import resolve_output_folder
from rollbook.streaming import intake, register, rolls, sheets
from rollbook.streaming.batches import (
    run_available_now,
    get_counts_table,
    with_rocksdb_state_store,
)

# Enough state store partitions for a few hundred counters, regardless of cluster size.
COUNTER_STATE_PARTITIONS = 4


def stream_students_by_sector(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update sheet A2's counts for all years from the stream of student records."""
    folder = f"{resolve_output_folder(spark, target, 'streams')}/students_by_sector"
    # Spark keeps a state store per shuffle partition. Partial counts still run per input split.
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": COUNTER_STATE_PARTITIONS}
    )
    enrolment = Feed(session, source, "enrolment", files_per_batch)
    run_available_now(sheets.build_students_by_sector_writer(enrolment, folder))
    schema = "school_year INT, level STRING, sector STRING, sex STRING, n LONG"
    return _read_counts(spark, folder, schema)


def stream_teachers_by_sector(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update sheet A10's counts for all years from the stream of assignments."""
    folder = f"{resolve_output_folder(spark, target, 'streams')}/teachers_by_sector"
    assignments = Feed(spark, source, "assignments", files_per_batch)
    staff, schools = read_tables(spark, source, "staff", "schools")
    run_available_now(
        sheets.build_teachers_by_sector_writer(assignments, staff, schools, folder)
    )
    schema = "school_year INT, level_group STRING, sector STRING, sex STRING, n LONG"
    return _read_counts(spark, folder, schema)


def stream_cell_store(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply a stream of edits to the stored cells, handling late and duplicate events."""
    folder = f"{resolve_output_folder(spark, target, 'streams')}/cell_store"
    edits = Feed(
        with_rocksdb_state_store(spark), source, "cell_writes", files_per_batch
    )
    stored_cells = read_table(spark, source, "stored_cells")
    run_available_now(sheets.build_cell_store_writer(edits, stored_cells, folder))
    return CellStore(folder, stored_cells).read().select(*stored_cells.columns)


def stream_school_rolls(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update school rolls, counting each student once per year at their latest school."""
    folder = f"{resolve_output_folder(spark, target, 'streams')}/school_rolls"
    enrolment = Feed(
        with_rocksdb_state_store(spark), source, "enrolment", files_per_batch
    )
    run_available_now(rolls.build_school_rolls_writer(enrolment, folder))
    return _read_counts(spark, folder, "school_id LONG, school_year INT, roll LONG")


def stream_daily_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count new census records per entry day and school year, ignoring duplicate deliveries."""
    folder = f"{resolve_output_folder(spark, target, 'streams')}/daily_intake"
    enrolment = Feed(
        with_rocksdb_state_store(spark), source, "enrolment", files_per_batch
    )
    run_available_now(intake.build_daily_intake_writer(enrolment, folder))
    schema = "entry_day DATE, school_year INT, n_records LONG, n_incomplete LONG"
    return _read_counts(spark, folder, schema)


def stream_register_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge a stream of corrections into the student record history and return all versions."""
    folder = f"{resolve_output_folder(spark, target, 'streams')}/register_history"
    changes = Feed(
        with_rocksdb_state_store(spark), source, "enrolment_changes", files_per_batch
    )
    enrolment = read_table(spark, source, "enrolment")
    run_available_now(
        register.build_register_history_writer(changes, enrolment, folder)
    )
    history_table = register.get_history_table(spark, folder)
    history_table.create_if_missing(history.init_history(enrolment))
    return history.get_versions(history_table.read())


def register_as_of(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: str = SUBMITTED_AT,
) -> DataFrame:
    """Return a point-in-time snapshot of the register, for auditing submitted figures.

    The history in the target is updated first, because a correction can arrive long after it
    was made.
    """
    return history.get_records_as_of(
        stream_register_history(spark, source, target), as_of
    )


def _read_counts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Return a stream's current counts, or an empty DataFrame if no file has arrived yet."""
    table = get_counts_table(spark, folder)
    return table.read() if table.exists() else spark.createDataFrame([], schema)
