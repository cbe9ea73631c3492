"""A persisted copy of the cell table that supports incremental updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rollbook.operators import cells
from rollbook.operators.cells import CELL_KEY
from rollbook.operators.joins import bloom_prefilter, sparse_join
from rollbook.operators.years import filter_years, distinct_years
from rollbook.sources.loads import IncrementalTable
from rollbook.sources.schemas import SCHEMAS
from rollbook.sources.versioned import VersionedTable
from rollbook.sources.workspace import stage

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class CellStore:
    """A table with one row per cell, partitioned by year and seeded from ``initial_cells``.

    Update a given store through only one of ``set``, ``add`` or ``replay``. Updates are atomic
    and rewrite only the affected year partitions.
    """

    def __init__(self, folder: str, initial_cells: DataFrame) -> None:
        self._opening = initial_cells
        self._cells = VersionedTable(
            initial_cells.sparkSession, f"{folder}/cells", "school_year"
        )
        self._applied = IncrementalTable(
            initial_cells.sparkSession, f"{folder}/applied", SCHEMAS["cell_writes"]
        )

    def read(self) -> DataFrame:
        """Return the current cells."""
        return self._cells.read() if self._cells.exists() else self._opening

    def set(self, edits: DataFrame) -> None:
        """Apply overwrite edits, ignoring any older than the cell's last recorded overwrite."""
        if not self._cells.exists():
            self._cells.replace(cells.set_cells(self._opening, edits))
            return
        newer_edits = stage(
            self._newer_overwrites(edits, distinct_years(edits)), "newer-overwrites"
        )
        self._upsert(cells.set_cells, newer_edits, distinct_years(newer_edits))

    def add(self, edits: DataFrame) -> None:
        """Apply the additive edits whose IDs are not yet in the applied-edits log.

        Edits are logged first, and the cell table records the last load it merged. If a run fails
        between the two writes, the next run picks up the pending edits.
        """
        additions = edits.where(cells.IS_ADD)
        new_additions = additions.distinct()
        if self._applied.last():
            applied = filter_years(self._applied.read(), distinct_years(additions))
            applied = bloom_prefilter(applied, additions, ["write_id"])
            new_additions = new_additions.join(applied, "write_id", "anti")
        last_merged_id = self._cells.batch_id or 0
        load_id = self._applied.add(new_additions)
        pending = self._applied.read(after=last_merged_id)
        years = self._applied.years(after=last_merged_id)
        self._upsert(cells.add_to_cells, pending, years, load_id)

    def replay(self, edits: DataFrame, batch_id: int, may_repeat: bool = True) -> None:
        """Apply a batch of overwrites and additions, respecting event-time order across batches.

        Overwrites may be redelivered, but an addition must appear in only one batch. A retried
        batch changes no cells but is still read, so that a stream can commit its state. If the
        batch has no duplicate edits, set ``may_repeat`` to false to skip deduplication.
        """
        prev_load_id = self._applied.add(edits) - 1
        if self._cells.has_batch(batch_id):
            return
        edits = self._applied.read(after=prev_load_id)
        years = self._applied.years(after=prev_load_id)
        if self._cells.exists() and years:
            if (
                prior_additions := self._overtaken_additions(edits, years, prev_load_id)
            ) is not None:
                # A batch retried after a failure appears twice in the applied-edits log.
                edits = edits.unionByName(prior_additions)
                may_repeat = True
        self._upsert(
            partial(cells.replay_edits, may_repeat=may_repeat), edits, years, batch_id
        )

    def _newer_overwrites(self, edits: DataFrame, years: Sequence[int]) -> DataFrame:
        candidates = bloom_prefilter(
            self._cells.read(years), edits.where(cells.IS_SET), CELL_KEY
        )
        return cells.newer_overwrites(candidates, edits)

    def _overtaken_additions(
        self, edits: DataFrame, years: Sequence[int], max_load_id: int
    ) -> DataFrame | None:
        """Return logged additions that may need reapplying after a late-arriving overwrite.

        If there are no late overwrites, return ``None`` without reading the log.
        """
        late_overwrites = self._newer_overwrites(edits, years).where(
            "written_at <= last_added_at"
        )
        late_overwrites = stage(
            late_overwrites.select(*CELL_KEY, "written_at"), "late-overwrites"
        )
        if (
            min_written_at := late_overwrites.selectExpr(
                "STRING(min(written_at))"
            ).first()[0]
        ) is None:
            return None
        is_recent_addition = (
            f"{cells.IS_ADD} AND written_at >= TIMESTAMP_NTZ'{min_written_at}'"
        )
        additions = filter_years(self._applied.read(until=max_load_id), years).where(
            is_recent_addition
        )
        return sparse_join(
            additions, late_overwrites.select(*CELL_KEY), CELL_KEY, "semi"
        )

    def _upsert(
        self,
        merge_fn: MergeFunction,
        edits: DataFrame,
        years: Sequence[int],
        batch_id: int | None = None,
    ) -> None:
        """Merge edits into the affected cells. Unchanged cells are copied without a shuffle."""
        if not self._cells.exists():
            self._cells.replace(merge_fn(self._opening, edits), batch_id=batch_id)
        elif years:
            stored_cells = self._cells.read(years)
            changed_keys = edits.select(*CELL_KEY).distinct()
            merged = merge_fn(
                sparse_join(stored_cells, changed_keys, CELL_KEY, "semi"), edits
            )
            unchanged = sparse_join(stored_cells, changed_keys, CELL_KEY, "anti")
            self._cells.replace(unchanged.unionByName(merged), years, batch_id)
