"""Maintain the register history from a stream of corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rollbook.operators.years import distinct_years
from rollbook.plans.register.history import init_history, merge_changes
from rollbook.sources.feeds import Feed
from rollbook.sources.versioned import VersionedTable
from rollbook.sources.workspace import stage
from rollbook.streaming.batches import build_foreach_batch_writer


def get_history_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the stream's history table, partitioned by school year."""
    return VersionedTable(spark, f"{folder}/history", "school_year")


def build_register_history_writer(
    changes: Feed, enrolment: DataFrame, folder: str
) -> DataStreamWriter:
    """Build a writer that stores every version of the student records, seeded from ``enrolment``.

    Changes are deduplicated by id in the state store, so a micro-batch rewrites only the year
    partitions that have new changes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_changes = stage(batch_df, "changes", enrolment.sparkSession)
        history = get_history_table(enrolment.sparkSession, folder)
        if not history.exists():
            history.replace(
                merge_changes(init_history(enrolment), new_changes), batch_id=batch_id
            )
        elif not history.has_batch(batch_id) and (years := distinct_years(new_changes)):
            history.replace(
                merge_changes(history.read(years), new_changes), years, batch_id
            )

    return build_foreach_batch_writer(
        changes, changes.rows().dropDuplicates(["change_id"]), folder, process_batch
    )
