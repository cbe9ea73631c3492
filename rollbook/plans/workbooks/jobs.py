"""Jobs that update and export school workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.workbooks.grids import export_grids
from rollbook.plans.workbooks.store import CellStore
from rollbook.sources.tables import Source, read_table, read_tables
from rollbook.sources.workspace import resolve_output_folder


def cells_set(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert overwrite edits into a persisted copy of the cells, with last-write-wins semantics."""
    stored_cells, edits = read_tables(spark, source, "stored_cells", "cell_writes")
    store = CellStore(
        f"{resolve_output_folder(spark, target, 'workbooks')}/overwritten", stored_cells
    )
    store.set(edits)
    return store.read().drop("last_written_at")


def cells_add(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge additive edits into a persisted copy of the cells, applying each exactly once."""
    stored_cells, edits = read_tables(spark, source, "stored_cells", "cell_writes")
    store = CellStore(
        f"{resolve_output_folder(spark, target, 'workbooks')}/added", stored_cells
    )
    store.add(edits)
    return store.read()


def sheet_grid_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export all school sheets as CSV grids partitioned by year and sheet, and read them back."""
    path = f"{resolve_output_folder(spark, target, 'workbooks')}/grids"
    return export_grids(read_table(spark, source, "stored_cells"), path)
