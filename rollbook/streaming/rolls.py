"""Maintain school rolls from a stream of student records."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.functions.text import all_not_null
from rollbook.operators.years import distinct_years
from rollbook.sources.feeds import Feed
from rollbook.sources.versioned import VersionedTable
from rollbook.sources.workspace import stage
from rollbook.streaming.batches import add_to_counts, build_foreach_batch_writer

_STUDENT_YEAR_KEY = ["student_id", "school_year"]
_SCHOOL_YEAR_KEY = ["school_id", "school_year"]

# Binary layout of a record in the state store. Existing checkpoints depend on it.
_PACKED_RECORD_DTYPE = np.dtype(
    [
        ("school_year", "<i4"),
        ("recorded_at", "<i8"),
        ("school_id", "<i8"),
        ("batch", "<i8"),
    ]
)
# In a streaming query, current_timestamp() is the micro-batch timestamp and is stable on replay.
_BATCH_TIMESTAMP_EXPR = "unix_micros(current_timestamp()) AS batch"
MAX_BUFFERED_RECORDS = 1_500_000


def build_school_rolls_writer(enrolment: Feed, folder: str) -> DataStreamWriter:
    """Build a writer that maintains school rolls, counting each student at their latest school.

    Placements are derived from the state store. If a student has had only one school so far, any
    earlier record identifies where they were counted. The few with several schools are tracked in
    the ``movers`` table, which is updated after the rolls so that a replay sees its prior contents.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(batch_df, "placements", enrolment.spark)
        if not (years := distinct_years(staged_df)):
            return
        rolls_table = VersionedTable(enrolment.spark, f"{folder}/counts", "school_year")
        movers_table = VersionedTable(
            enrolment.spark, f"{folder}/movers", "school_year"
        )
        multi_school_df = staged_df.where("has_several_schools")
        current_df = multi_school_df.selectExpr(
            *_STUDENT_YEAR_KEY, "school_id AS listed_school_id"
        )
        previous_df = (
            movers_table.read(years)
            if movers_table.exists()
            else current_df.where("false")
        )
        decrements = multi_school_df.join(
            previous_df, _STUDENT_YEAR_KEY, "left"
        ).selectExpr(
            "coalesce(listed_school_id, earlier_school_id)", "school_year", "-1L"
        )
        deltas = staged_df.selectExpr(*_SCHOOL_YEAR_KEY, "1L AS roll").union(decrements)
        add_to_counts(
            rolls_table,
            deltas.where(all_not_null("school_id")),
            _SCHOOL_YEAR_KEY,
            batch_id,
            years,
        )
        movers_table.replace(
            previous_df.join(current_df, _STUDENT_YEAR_KEY, "anti").unionByName(
                current_df
            ),
            years,
        )

    placements = _track_placements(enrolment.rows(needs=["school_id", "recorded_at"]))
    return build_foreach_batch_writer(
        enrolment, placements, folder, process_batch
    ).outputMode("update")


def _track_placements(enrolment: DataFrame) -> DataFrame:
    """Return the latest school for each student and year that is new or may have changed school.

    State store overhead grows with key count and size, so all of a student's years are packed
    under one key. ``earlier_school_id`` may come from any record in an earlier micro-batch.
    """
    records = (
        enrolment.where(all_not_null(*_STUDENT_YEAR_KEY, "school_id"))
        .select(*_STUDENT_YEAR_KEY, "recorded_at", "school_id")
        # Co-locate most of a student's years while spreading skewed placeholder ids across tasks.
        .repartition("student_id", "school_id")
        .selectExpr("*", _BATCH_TIMESTAMP_EXPR)
    )
    state_df = (
        _pack_latest_records(records)
        .groupBy("student_id")
        .agg(F.collect_list("parcel").alias("parcels"))
    )
    return _extract_placements(state_df.selectExpr("*", _BATCH_TIMESTAMP_EXPR))


def _pack_latest_records(records: DataFrame) -> DataFrame:
    """Pack each student's latest record per year into a binary ``parcel``, one buffer at a time.

    This keeps duplicate rows and the many records of a placeholder id out of the state store.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def pack_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        null_sentinel = np.iinfo(np.int64).min
        table = pa.Table.from_batches(batches)
        student_ids, *fields = (
            column.cast("int64").fill_null(null_sentinel).to_numpy() for column in table
        )
        years, recorded_at, school_ids, _ = fields
        order = np.lexsort((school_ids, recorded_at, years, student_ids))
        is_group_end = (np.diff(student_ids[order]) != 0) | (np.diff(years[order]) != 0)
        latest_idx = order[np.append(is_group_end, True)]

        latest_records = np.rec.fromarrays(
            [field[latest_idx] for field in fields], dtype=_PACKED_RECORD_DTYPE
        )
        unique_ids, group_starts = np.unique(student_ids[latest_idx], return_index=True)
        offsets = (
            np.append(group_starts, len(latest_idx)) * _PACKED_RECORD_DTYPE.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(latest_records.tobytes())]
        packed = pa.Array.from_buffers(pa.binary(), len(unique_ids), buffers)
        return pa.record_batch({"student_id": unique_ids, "parcel": packed})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches, n_buffered_rows = [], 0
        for batch in batches:
            buffered_batches.append(batch)
            n_buffered_rows += batch.num_rows
            if n_buffered_rows >= MAX_BUFFERED_RECORDS:
                yield pack_batches(buffered_batches)
                buffered_batches, n_buffered_rows = [], 0
        if n_buffered_rows:
            yield pack_batches(buffered_batches)

    return records.mapInArrow(pack_partition, "student_id BIGINT, parcel BINARY")


def _extract_placements(state_df: DataFrame) -> DataFrame:
    """Extract each student's placements for the years with records in the current micro-batch."""

    def unpack_placements(state_batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = pc.binary_join(state_batch["parcels"].cast(pa.list_(pa.binary())), b"")
        records = np.frombuffer(
            b"".join(packed.to_numpy(zero_copy_only=False)), _PACKED_RECORD_DTYPE
        )
        record_counts = (
            pc.binary_length(packed).to_numpy() // _PACKED_RECORD_DTYPE.itemsize
        )
        student_ids = np.repeat(state_batch["student_id"].to_numpy(), record_counts)
        order = np.lexsort(
            (
                records["school_id"],
                records["recorded_at"],
                records["school_year"],
                student_ids,
            )
        )
        student_ids = student_ids[order]
        years = records["school_year"][order]
        school_ids = records["school_id"][order]
        is_new = records["batch"][order] == state_batch["batch"][0].as_py()

        group_starts = np.flatnonzero(
            np.append(True, (np.diff(student_ids) != 0) | (np.diff(years) != 0))
        )
        latest_idx = np.append(group_starts[1:], len(records)) - 1
        has_several_schools = np.minimum.reduceat(
            school_ids, group_starts
        ) < np.maximum.reduceat(school_ids, group_starts)
        earlier_idx = np.maximum.reduceat(
            np.where(is_new, -1, np.arange(len(records))), group_starts
        )
        return pa.record_batch(
            {
                "student_id": student_ids[latest_idx],
                "school_year": years[latest_idx],
                "school_id": school_ids[latest_idx],
                "has_several_schools": has_several_schools,
                "earlier_school_id": pa.array(
                    school_ids[earlier_idx], mask=earlier_idx < 0
                ),
            }
        ).filter(
            np.logical_or.reduceat(is_new, group_starts)
            & (has_several_schools | (earlier_idx < 0))
        )

    return state_df.mapInArrow(
        lambda batches: (
            unpack_placements(batch) for batch in batches if batch.num_rows
        ),
        """student_id BIGINT, school_year INT, school_id BIGINT,
        has_several_schools BOOLEAN, earlier_school_id BIGINT""",
    )
