"""Jobs that compute teacher staffing metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.staffing import mobility, supply
from rollbook.sources.tables import Source, read_table, read_tables


def teacher_headcount_fte(spark: SparkSession, source: Source) -> DataFrame:
    """Compute teacher headcounts and full-time equivalents, which assignment counts overstate."""
    return supply.compute_headcount_and_fte(
        *read_tables(spark, source, "assignments", "staff")
    )


def pupil_teacher_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Compute students per teacher and per qualified teacher by school, year and stage."""
    tables = read_tables(spark, source, "enrolment", "assignments", "staff")
    return supply.compute_pupil_teacher_ratios(*tables)


def class_staffing_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List classes without a teacher, without a qualified teacher, or without students."""
    return supply.find_staffing_gaps(
        *read_tables(spark, source, "enrolment", "assignments", "staff")
    )


def teacher_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Count the teachers who stay, move, stop teaching or arrive, by school and year."""
    return mobility.compute_turnover(read_table(spark, source, "assignments"))


def shared_teacher_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster schools by shared teachers into the smallest groups with additive headcounts."""
    return mobility.find_shared_teacher_clusters(
        read_table(spark, source, "assignments")
    )
