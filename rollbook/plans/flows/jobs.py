"""Jobs that compute year-over-year student flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.flows import grades, projection, schools
from rollbook.sources.tables import Source, read_table


def grade_flow_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute promotion, repetition and leaving rates per class from yearly student transitions."""
    return grades.flow_rates(
        grades.class_transitions(read_table(spark, source, "enrolment"))
    )


def reconstructed_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate survival and student-years per class for 1,000 entrants at each year's rates."""
    return grades.reconstruct_cohorts(
        grades.class_transitions(read_table(spark, source, "enrolment"))
    )


def cohort_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Count enrolled and on-time students by year for each primary entry cohort."""
    return grades.survival(read_table(spark, source, "enrolment"))


def entrants_with_preschool(spark: SparkSession, source: Source) -> DataFrame:
    """Count primary entrants who attended preschool, as inferred from their enrolment history."""
    return grades.preschool_experience(read_table(spark, source, "enrolment"))


def enrolment_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each student's yearly records into continuous spells, showing gaps and re-entries."""
    return schools.spells(read_table(spark, source, "enrolment"))


def school_feeder_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top three destination schools for students transferring out of each school."""
    return schools.feeder_flows(read_table(spark, source, "enrolment"))


def enrolment_projection(
    spark: SparkSession, source: Source, years_ahead: int = 5
) -> DataFrame:
    """Project enrolment by school and class from past flows, for capacity and staff planning."""
    return projection.project_enrolment(
        read_table(spark, source, "enrolment"), years_ahead
    )
