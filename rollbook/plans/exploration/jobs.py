"""Jobs that run the standalone exploratory queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.defaults import REVIEW_YEAR
from rollbook.plans.exploration import students, teachers
from rollbook.sources.tables import Source, read_table, read_tables


def stage_enrolment_by_type(
    spark: SparkSession, source: Source, year: int = REVIEW_YEAR
) -> DataFrame:
    """Count students by stage, raw school type and raw gender, sorted by stage."""
    return students.stage_enrolment_by_type(
        read_table(spark, source, "enrolment", year), year
    )


def class_age_crosstab(
    spark: SparkSession, source: Source, year: int = REVIEW_YEAR
) -> DataFrame:
    """Count males and females by class, official class name and age, sorted in that order."""
    tables = read_tables(spark, source, "enrolment", "class_levels", year=year)
    return students.class_age_crosstab(*tables, year)


def repeaters_crosstab(
    spark: SparkSession, source: Source, year: int = REVIEW_YEAR
) -> DataFrame:
    """Count male and female repeaters by class."""
    return students.repeaters_crosstab(
        read_table(spark, source, "enrolment", year), year
    )


def stage_crosstab(
    spark: SparkSession, source: Source, year: int = REVIEW_YEAR
) -> DataFrame:
    """Count males and females by stage of schooling."""
    return students.stage_crosstab(read_table(spark, source, "enrolment", year), year)


def new_entrants_by_class(
    spark: SparkSession, source: Source, year: int = REVIEW_YEAR
) -> DataFrame:
    """Count new entrants of known age by class, sorted by class."""
    return students.new_entrants_by_class(
        read_table(spark, source, "enrolment", year), year
    )


def stage_teachers(
    spark: SparkSession, source: Source, year: int = REVIEW_YEAR
) -> DataFrame:
    """Count assignments by stage, raw gender and raw school type, including unmatched ones."""
    tables = read_tables(spark, source, "assignments", "staff", "schools")
    return teachers.stage_teachers(*tables, year)


def stage_qualified_teachers(
    spark: SparkSession, source: Source, year: int = REVIEW_YEAR
) -> DataFrame:
    """Count qualified teachers' assignments by stage and raw gender."""
    tables = read_tables(spark, source, "assignments", "staff")
    return teachers.stage_qualified_teachers(*tables, year)


def stage_teacher_qualifications(
    spark: SparkSession, source: Source, year: int = REVIEW_YEAR
) -> DataFrame:
    """Count qualified teachers' assignments by stage, gender, and qualification level and name."""
    tables = read_tables(spark, source, "assignments", "staff")
    return teachers.stage_qualified_teachers(
        *tables, year, ["gender", "qual_level", "qual_name"]
    )


def class_age_crosstab_literal(
    spark: SparkSession, source: Source, year: int = REVIEW_YEAR
) -> DataFrame:
    """Build the class and age crosstab with the counts of a student self-join across all years."""
    tables = read_tables(spark, source, "enrolment", "class_levels")
    return students.class_age_crosstab(*tables, year, literal=True)


def stage_crosstab_literal(
    spark: SparkSession, source: Source, year: int = REVIEW_YEAR
) -> DataFrame:
    """Build the stage crosstab, counting each record under every stage its student appears in."""
    return students.stage_crosstab(
        read_table(spark, source, "enrolment"), year, literal=True
    )


def new_entrants_by_class_literal(
    spark: SparkSession, source: Source, year: int = REVIEW_YEAR
) -> DataFrame:
    """Count new entrants by class, weighting each by their number of records with a birth date."""
    enrolment = read_table(spark, source, "enrolment")
    return students.new_entrants_by_class(enrolment, year, literal=True)
