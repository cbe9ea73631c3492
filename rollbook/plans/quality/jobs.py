"""Data quality jobs for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.quality import classes, profiles, rolls, students
from rollbook.sources.tables import Source, read_table, read_tables

DATABASE_TABLES = ("enrolment", "assignments", "staff", "schools", "class_levels")


def source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the five source tables with row, null and distinct counts."""
    return profiles.profile_columns(_database_tables(spark, source))


def unmatched_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count by year the rows that each join between the source tables would drop or duplicate."""
    return profiles.check_foreign_keys(_database_tables(spark, source))


def student_identity_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find students with conflicting genders or birth dates, and suggest the most frequent ones."""
    return students.identity_conflicts(read_table(spark, source, "enrolment"))


def status_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the declared repeater and new entrant flags against each student's history."""
    return students.audit_status(read_table(spark, source, "enrolment"))


def reissued_student_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Link apparent leavers to new ids at the same school to find false dropouts and entrants."""
    return students.reissued_ids(read_table(spark, source, "enrolment"))


def level_scheme_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """List every class code with its level under all five schemes, to show where they disagree."""
    return classes.scheme_crosswalk(
        *read_tables(spark, source, "enrolment", "assignments")
    )


def class_name_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List classes with multiple or unofficial names, which exclude students from grade sheets."""
    return classes.name_conflicts(
        *read_tables(spark, source, "enrolment", "class_levels")
    )


def cross_sheet_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Find the schools whose totals differ between the sector, age and grade sheets."""
    return classes.cross_sheet_differences(read_table(spark, source, "enrolment"))


def school_roll_swings(spark: SparkSession, source: Source) -> DataFrame:
    """Flag schools with a large year-on-year change in roll, including to or from zero."""
    return rolls.roll_swings(read_table(spark, source, "enrolment"))


def _database_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    return dict(
        zip(DATABASE_TABLES, read_tables(spark, source, *DATABASE_TABLES), strict=True)
    )
