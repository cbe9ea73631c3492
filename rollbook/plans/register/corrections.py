"""Apply late-arriving corrections to the register.

A change either replaces or deletes all records for one student and year. When several changes
share a key, the latest one wins, with ties broken by the highest change ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.counting import count_by
from rollbook.operators.groups import max_row_per_group
from rollbook.operators.joins import bloom_prefilter, sparse_join
from rollbook.plans.register.records import STUDENT_YEAR_KEY, get_sector_records

SECTOR_COUNT_KEY = ("school_year", "level", "sector", "sex")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each student and year."""
    return max_row_per_group(
        changes, STUDENT_YEAR_KEY, ["changed_at", "change_id"]
    ).drop("n_rows")


def filter_newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest change per key if newer than all applied ones, dropping duplicates."""
    order_key = "struct(changed_at, change_id)"
    latest_applied = applied.groupBy(*STUDENT_YEAR_KEY).agg(
        F.expr(f"max({order_key}) AS standing")
    )
    joined = get_latest_changes(changes).join(
        latest_applied, list(STUDENT_YEAR_KEY), "left"
    )
    return joined.where(f"standing IS NULL OR {order_key} > standing").select(
        *changes.columns
    )


def init_register(enrolment: DataFrame) -> DataFrame:
    """Initialise a register by adding change-tracking columns to the enrolment records.

    Corrected records store their ``change_id``, and deleted ones are kept as ``is_delete``
    tombstones. Without these, a late-arriving older change would overwrite a newer one.
    """
    return enrolment.selectExpr(
        "*", "CAST(NULL AS BIGINT) AS change_id", "false AS is_delete"
    )


def get_applied_changes(register: DataFrame) -> DataFrame:
    """Return the applied changes stored in the register."""
    return register.where("change_id IS NOT NULL").withColumnRenamed(
        "recorded_at", "changed_at"
    )


def apply_changes(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the register. The merge is idempotent and order-independent.

    Records of unchanged students pass through without a shuffle.
    """
    latest_changes = get_latest_changes(
        get_applied_changes(register).unionByName(changes)
    )
    changed_keys = changes.select(*STUDENT_YEAR_KEY).distinct()
    unchanged = sparse_join(
        register.where("change_id IS NULL"), changed_keys, STUDENT_YEAR_KEY, "anti"
    )
    return unchanged.unionByName(
        latest_changes.withColumnRenamed("changed_at", "recorded_at")
    )


def get_current_records(register: DataFrame) -> DataFrame:
    """Return the register's student records, without tombstones or change-tracking columns."""
    return register.where("NOT is_delete").drop("change_id", "is_delete")


def init_sector_counts(enrolment: DataFrame) -> DataFrame:
    """Count records by year, level, sector and sex, initialising ``n_after`` to ``n_before``."""
    counts = count_by(get_sector_records(enrolment), *SECTOR_COUNT_KEY)
    return counts.selectExpr(
        *SECTOR_COUNT_KEY, "n AS n_before", "n AS n_after", "0L AS n_change"
    )


def refresh_sector_counts(
    counts: DataFrame, enrolment: DataFrame, applied: DataFrame, new_changes: DataFrame
) -> DataFrame:
    """Incrementally update ``n_after`` with ``new_changes``, which must be newer than ``applied``.

    Only affected students are processed. Their previous contribution is subtracted: the latest
    applied change if there is one, otherwise their enrolment records. A Bloom filter selects those
    records at scan time to avoid shuffling other students, and pre-aggregation handles hot keys.
    """
    keys = list(STUDENT_YEAR_KEY)
    latest_changes = get_latest_changes(new_changes)
    latest_applied = get_latest_changes(applied)
    superseded = latest_applied.where("NOT is_delete").join(
        latest_changes, keys, "semi"
    )
    candidates = get_sector_records(bloom_prefilter(enrolment, new_changes, keys))
    removed = count_by(candidates, "student_id", *SECTOR_COUNT_KEY).join(
        new_changes.join(latest_applied, keys, "anti"), keys, "semi"
    )
    added = latest_changes.where("NOT is_delete")
    return (
        counts.select(*SECTOR_COUNT_KEY, "n_before", "n_change")
        .union(removed.selectExpr(*SECTOR_COUNT_KEY, "0L", "-n"))
        .union(
            get_sector_records(superseded).selectExpr(*SECTOR_COUNT_KEY, "0L", "-1L")
        )
        .union(get_sector_records(added).selectExpr(*SECTOR_COUNT_KEY, "0L", "1L"))
        .groupBy(*SECTOR_COUNT_KEY)
        .agg(
            F.sum("n_before").alias("n_before"),
            F.expr("sum(n_before + n_change) AS n_after"),
            F.sum("n_change").alias("n_change"),
        )
        .where("n_before > 0 OR n_after > 0")
    )
