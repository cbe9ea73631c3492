"""Teacher supply metrics: headcounts, pupil-teacher ratios and staffing gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.levels import STAGES, TEACHER_LEVELS
from rollbook.functions.text import case_when, all_not_null, string_array
from rollbook.operators.counting import count_by
from rollbook.operators.pairing import with_qualification
from rollbook.session import compute_num_partitions

_SCHOOL_YEAR_KEY = ("school_id", "school_year")


def compute_headcount_and_fte(assignments: DataFrame, staff: DataFrame) -> DataFrame:
    """Count assignments, teachers and full-time equivalents (FTE) by year and level.

    Each teacher counts as one FTE per year, split equally across their assignments.
    """
    assignment_counts = count_by(
        assignments.where(all_not_null("staff_id", "school_year")),
        "staff_id",
        "school_year",
        f"{TEACHER_LEVELS.level()} AS level",
    )
    return (
        with_qualification(assignment_counts, staff)
        .selectExpr(
            "*", "n / sum(n) OVER (PARTITION BY staff_id, school_year) AS share"
        )
        .groupBy("school_year", "level")
        .agg(
            F.expr("sum(n) AS n_assignments"),
            F.expr("count(*) AS n_teachers"),
            F.expr("sum(share) AS fte"),
            F.expr("sum(IF(is_qualified, share, 0)) AS qualified_fte"),
        )
    )


def compute_pupil_teacher_ratios(
    enrolment: DataFrame, assignments: DataFrame, staff: DataFrame
) -> DataFrame:
    """Compute distinct students per teacher and per qualified teacher by school, year and stage."""
    # The stage is shuffled with every student, so encode it as an integer and decode it afterwards.
    stage_index = F.expr(STAGES.position())
    headcounts = _count_people(
        enrolment.withColumn("stage", stage_index),
        assignments.withColumn("stage", stage_index),
        staff,
        [*_SCHOOL_YEAR_KEY, "stage"],
    )
    return headcounts.where(all_not_null(*_SCHOOL_YEAR_KEY)).selectExpr(
        *_SCHOOL_YEAR_KEY,
        f"get({string_array(STAGES.levels)}, stage) AS level",
        "n_students",
        "n_teachers",
        "n_qualified",
        "try_divide(n_students, n_teachers) AS per_teacher",
        "try_divide(n_students, n_qualified) AS per_qualified",
    )


def find_staffing_gaps(
    enrolment: DataFrame, assignments: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return classes with no teacher, no qualified teacher or no students, labelled in ``gap``."""
    keys = [*_SCHOOL_YEAR_KEY, "class_code"]
    gap_expr = case_when(
        [
            ("n_students = 0", "'no_students'"),
            ("n_teachers = 0", "'no_teacher'"),
            ("n_qualified = 0", "'no_qualified_teacher'"),
        ]
    )
    return (
        _count_people(enrolment, assignments, staff, keys)
        .selectExpr(*keys, "n_students", "n_teachers", f"{gap_expr} AS gap")
        .where(all_not_null(*keys, "gap"))
    )


def _count_people(
    enrolment: DataFrame, assignments: DataFrame, staff: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count distinct students, teachers and qualified teachers in each non-empty group."""
    students = _deduplicate_members(enrolment, keys, "student_id")
    teachers = _deduplicate_members(assignments, keys, "staff_id")
    return (
        students.unionByName(
            with_qualification(teachers, staff), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            F.count("student_id").alias("n_students"),
            F.count("staff_id").alias("n_teachers"),
            F.count_if("is_qualified").alias("n_qualified"),
        )
    )


def _deduplicate_members(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the distinct non-null IDs per group, keeping task size independent of table size.

    Range partitioning co-locates a group's members so they are counted before the next shuffle,
    but still splits very large groups. Duplicates land in the same task and use no extra memory.
    """
    members = df.where(all_not_null(id_column)).select(*keys, id_column)
    return members.repartitionByRange(
        compute_num_partitions(df), *keys, id_column
    ).distinct()
