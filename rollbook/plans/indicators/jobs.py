"""Jobs that compute yearbook tables and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.indicators import ages, rates, reach, suppression, totals
from rollbook.sources.sinks import publish
from rollbook.sources.tables import Source, read_table, read_tables
from rollbook.sources.workspace import resolve_output_folder, stage


def enrolment_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count records and distinct students, with all subtotals over level, sector and sex."""
    return totals.with_all_subtotals(read_table(spark, source, "enrolment"))


def custom_scheme_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count students by level for user-defined schemes, specified as ordered range rules."""
    return totals.by_custom_schemes(
        *read_tables(spark, source, "enrolment", "level_rules")
    )


def district_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Compute gender parity, repeater share and private share by district, ranked by repetition."""
    return totals.by_district(*read_tables(spark, source, "enrolment", "schools"))


def net_enrolment_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute net and gross enrolment rates against each district's official-age population."""
    return rates.enrolment_rates(
        *read_tables(spark, source, "enrolment", "schools", "population")
    )


def small_count_suppression(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish each school's counts by class and sex, with primary and secondary cell suppression.

    ``public_tables`` contains only publishable values. The returned DataFrame also includes the
    unsuppressed counts and each cell's suppression status.
    """
    tables = stage(
        suppression.suppress_small_counts(read_table(spark, source, "enrolment")),
        "marks",
    )
    publish(
        tables.drop("n", "mark"),
        f"{resolve_output_folder(spark, target, 'indicators')}/public_tables",
    )
    return tables


def unknown_age_proration(spark: SparkSession, source: Source) -> DataFrame:
    """Prorate students of unknown age across their class's known ages so that totals reconcile."""
    return ages.prorate_unknown_ages(read_table(spark, source, "enrolment"))


def over_age_by_class(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of students at least two years older than their class's modal age."""
    return ages.over_age(read_table(spark, source, "enrolment"))


def approx_age_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of age in days for each class and year."""
    return ages.age_percentiles(read_table(spark, source, "enrolment"))


def approx_distinct_students(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate cumulative distinct students by year, per school and across all schools.

    The register is scanned once to build ``student_sketches``. The estimates use only that table,
    which can also be queried for any other range of years or set of schools.
    """
    sketches = reach.build_student_sketches(read_table(spark, source, "enrolment"))
    stored_sketches = publish(
        sketches,
        f"{resolve_output_folder(spark, target, 'indicators')}/student_sketches",
    )
    return reach.cumulative_students_served(stored_sketches)
