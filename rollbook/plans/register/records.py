"""Record-level views of the register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import ages, codes
from rollbook.functions.levels import STUDENT_LEVELS
from rollbook.functions.text import all_not_null
from rollbook.operators.groups import max_row_per_group

STUDENT_YEAR_KEY = ("student_id", "school_year")

# For each student and year, deduplication keeps the record that sorts highest on these columns.
_DEDUP_ORDER = (
    "recorded_at",
    "school_id",
    "class_code",
    "dob",
    "school_type",
    "gender",
    "status",
    "class_name",
)


def classify_records(enrolment: DataFrame) -> DataFrame:
    """Derive the level, sector, sex, age and per-sheet age bands of each record."""
    return enrolment.selectExpr(
        *STUDENT_YEAR_KEY,
        "class_code",
        f"{STUDENT_LEVELS.level()} AS level",
        f"{codes.student_sector()} AS sector",
        f"{codes.sex()} AS sex",
        f"{ages.census_age()} AS age",
    ).selectExpr(
        "*",
        f"{ages.ALL_STUDENT_AGES.label()} AS band_a3",
        f"{ages.PRIMARY_AGES.label()} AS band_a5",
        f"{ages.LOWER_SECONDARY_AGES.label()} AS band_a6",
        f"{ages.ENTRANT_AGES.label()} AS band_a8",
    )


def get_sector_records(enrolment: DataFrame) -> DataFrame:
    """Return the records counted on sheet A2 in any year, with ``level``, ``sector`` and ``sex``."""
    return enrolment.selectExpr(
        "*",
        f"{STUDENT_LEVELS.level()} AS level",
        f"{codes.student_sector()} AS sector",
        f"{codes.sex()} AS sex",
    ).where(all_not_null("school_year", "level", "gender"))


def deduplicate_student_years(enrolment: DataFrame) -> DataFrame:
    """Return the latest record per student and year, with that key's row count in ``n_rows``."""
    valid_records = enrolment.where(all_not_null(*STUDENT_YEAR_KEY))
    return max_row_per_group(valid_records, STUDENT_YEAR_KEY, _DEDUP_ORDER).drop(
        "recorded_at"
    )


def build_final_register(enrolment: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one record per student and year after all corrections, using one shuffle and no join.

    Changes take precedence: the latest change is kept if there is one, otherwise the latest record.
    """
    corrections = changes.withColumn("recorded_at", F.col("changed_at"))
    versions = enrolment.where(all_not_null(*STUDENT_YEAR_KEY)).unionByName(
        corrections, allowMissingColumns=True
    )
    latest = max_row_per_group(
        versions, STUDENT_YEAR_KEY, ["changed_at", "change_id", *_DEDUP_ORDER]
    )
    return latest.where("is_delete IS NOT TRUE").select(
        *STUDENT_YEAR_KEY, *_DEDUP_ORDER
    )


def filter_missing_keys(enrolment: DataFrame) -> DataFrame:
    """Return the records with a null student ID or school year."""
    return enrolment.where(f"NOT ({all_not_null(*STUDENT_YEAR_KEY)})")
