"""Version history (SCD Type 2) of student records, with point-in-time queries.

A version is valid from ``valid_from`` until the next change for that student and year, recorded
in ``ended_by`` and ``valid_to``. Changes are ordered by timestamp and then by ID, and always come
after the original records. The stored history also keeps an ``is_delete`` tombstone for each
deletion. Tombstones are not versions, but are needed to order late-arriving changes correctly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import with_successor
from rollbook.operators.joins import sparse_join
from rollbook.plans.register.records import STUDENT_YEAR_KEY
from rollbook.sources.schemas import STUDENT_RECORD_SCHEMA

_VALUE_COLUMNS = (*STUDENT_RECORD_SCHEMA.names, "school_id")
_VERSION_ORDER = ("valid_from", "change_id")


def init_history(enrolment: DataFrame) -> DataFrame:
    """Initialise a history with one open-ended version per enrolment record."""
    return enrolment.selectExpr(
        *_VALUE_COLUMNS,
        "CAST(NULL AS BIGINT) AS change_id",
        "recorded_at AS valid_from",
        "CAST(NULL AS BIGINT) AS ended_by",
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
        "false AS is_delete",
    )


def merge_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the history. The merge is idempotent and order-independent.

    Only the changes of affected students are resequenced. Their original records need no sorting
    because the earliest change closes them, and unaffected students are not shuffled.
    """
    keys = list(STUDENT_YEAR_KEY)
    incoming = changes.selectExpr(
        *_VALUE_COLUMNS, "change_id", "changed_at AS valid_from", "is_delete"
    )
    earliest = incoming.groupBy(*keys).agg(
        F.min(F.struct(*_VERSION_ORDER)).alias("earliest")
    )

    current_end = (
        "nvl2(ended_by, struct(valid_to AS valid_from, ended_by AS change_id), NULL)"
    )
    originals = sparse_join(
        history.where("change_id IS NULL"), earliest, keys, "left", gather=True
    )
    originals = originals.withColumn(
        "successor", F.expr(f"least(earliest, {current_end})")
    )

    applied = history.where("change_id IS NOT NULL")
    affected, unaffected = (
        sparse_join(applied, earliest, keys, how) for how in ("semi", "anti")
    )
    affected = affected.select(*incoming.columns).union(incoming)
    sequenced = with_successor(affected.distinct(), keys, _VERSION_ORDER)

    end_columns = {
        "ended_by": F.col("successor.change_id"),
        "valid_to": F.col("successor.valid_from"),
    }
    updated = originals.unionByName(sequenced, allowMissingColumns=True).withColumns(
        end_columns
    )
    return updated.select(*history.columns).unionByName(unaffected)


def get_versions(history: DataFrame) -> DataFrame:
    """Return the versions in a stored history, excluding tombstones."""
    return history.where("NOT is_delete").drop("is_delete")


def get_records_as_of(versions: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return the student records valid at local time ``as_of``, with the ``enrolment`` columns.

    ``valid_from`` is inclusive, and a null ``valid_from`` means there is no lower bound.
    """
    as_of_literal = f"TIMESTAMP_NTZ'{datetime.fromisoformat(str(as_of))}'"
    has_started = f"valid_from IS NULL OR valid_from <= {as_of_literal}"
    snapshot = versions.where(has_started).where(
        f"valid_to IS NULL OR valid_to > {as_of_literal}"
    )
    return snapshot.selectExpr(*_VALUE_COLUMNS, "valid_from AS recorded_at")
