"""Jobs that compute and publish the questionnaire."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.ages import has_census_day
from rollbook.operators.years import filter_years, distinct_years
from rollbook.plans.defaults import REPORTING_YEAR
from rollbook.plans.questionnaire import (
    comparisons,
    layout,
    ledger,
    reports,
    schools,
    template,
)
from rollbook.plans.register import extracts, records
from rollbook.plans.workbooks.grids import export_national_grids
from rollbook.session import run_concurrently
from rollbook.sources.files import Folder
from rollbook.sources.schemas import (
    PUBLISHED_CELL_SCHEMA,
    STUDENT_RECORD_SCHEMA,
    SchemaMismatch,
)
from rollbook.sources.sinks import BY_YEAR_AND_SHEET, publish, read_published
from rollbook.sources.tables import Source, read_table, read_tables
from rollbook.sources.workspace import checkpoint, resolve_output_folder, stage

log = logging.getLogger(__name__)


def questionnaire_export(
    spark: SparkSession,
    source: Source,
    year: int = REPORTING_YEAR,
    target: str | None = None,
    require_headers: bool = False,
) -> DataFrame:
    """Publish all eight sheets for one year as a cell table and return the cells.

    Writes ``cells`` (partitioned by year and sheet), ``rejects`` (skipped record counts) and
    ``unplaced`` (headings missing from the template). With ``require_headers``, a missing heading
    fails the job before any output is written. A rerun overwrites only that year.
    """
    lines = ledger.corrected_ledger(_read_census(spark, source, year), year)
    output_dir = resolve_output_folder(spark, target, "questionnaire")
    return _publish_ledger(lines, output_dir, [year], require_headers)


def census_release(
    spark: SparkSession,
    source: Source,
    year: int = REPORTING_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Run the year-end pipeline: merge extracts and corrections, deduplicate students and publish.

    Under ``release``, writes the year's final ``register``, the sheets as CSV ``grids``, and the
    ``cells``, ``rejects`` and ``unplaced`` export tables. Records without a student ID go to
    ``unidentified``. Malformed extract lines have no year of their own, so they go to
    ``extract_quarantine`` under the release year. A rerun overwrites only that year. Returns the
    cells read back from the exported grids.
    """
    table_names = (
        "enrolment_extract",
        "enrolment_changes",
        *ledger.CensusTables._fields,
    )
    extract, changes, enrolment, *other_tables = read_tables(
        spark, source, *table_names, year=year
    )
    output_dir = f"{resolve_output_folder(spark, target, 'questionnaire')}/release"

    def write_table(df: DataFrame, name: str, rebalance: bool = False) -> DataFrame:
        return publish(df, f"{output_dir}/{name}", years=[year], rebalance=rebalance)

    lines = extracts.parse_lines(extract).withColumn(
        "raw_line", F.expr("IF(verdict = 'ok', NULL, raw_line)")
    )
    lines = stage(
        lines.where(f"verdict != 'ok' OR school_year = {year}"), "extract_lines"
    )
    malformed = lines.where("verdict != 'ok'").drop(*STUDENT_RECORD_SCHEMA.names)
    combined = filter_years(enrolment, year).unionByName(
        lines.where("verdict = 'ok'").select(*STUDENT_RECORD_SCHEMA.names),
        allowMissingColumns=True,
    )
    register, _, _ = run_concurrently(
        spark,
        lambda: write_table(
            records.build_final_register(combined, filter_years(changes, year)),
            "register",
        ),
        lambda: write_table(
            records.filter_missing_keys(combined), "unidentified", rebalance=True
        ),
        lambda: write_table(
            malformed.withColumn("school_year", F.lit(year)),
            "extract_quarantine",
            rebalance=True,
        ),
    )
    ledger_lines = ledger.corrected_ledger(
        ledger.CensusTables(register, *other_tables), year
    )
    return export_national_grids(
        _publish_ledger(ledger_lines, output_dir, [year]), f"{output_dir}/grids", year
    )


def questionnaire_export_literal(
    spark: SparkSession,
    source: Source,
    year: int = REPORTING_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Publish one year using literal counting, for comparison with previously submitted figures.

    The tables go to the target's ``literal`` folder, so they never overwrite the corrected ones.
    """
    lines = ledger.literal_ledger(_read_census(spark, source), year)
    output_dir = resolve_output_folder(spark, target, "questionnaire")
    return _publish_ledger(lines, f"{output_dir}/literal", [year])


def questionnaire_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    years_per_pass: int = 8,
) -> DataFrame:
    """Backfill all available years, resuming where an earlier run on the same target stopped.

    Once all of a year's tables are written, a marker is added to ``complete`` and later runs skip
    that year. Years in a batch share one scan; smaller batches lose less work if interrupted.
    """
    census = _read_census(spark, source)
    output_dir = resolve_output_folder(spark, target, "questionnaire")
    marker_dir = Folder(spark, f"{output_dir}/complete")
    completed_years = {
        int(name.removesuffix(".json")) for name in marker_dir.glob("[0-9]*.json")
    }
    valid_year_tables = (
        table.where(has_census_day())
        for table in (census.enrolment, census.assignments)
    )
    pending_years = [
        year
        for year in distinct_years(*valid_year_tables)
        if year not in completed_years
    ]

    Folder(spark, f"{output_dir}/cells").create()
    for start in range(0, len(pending_years), years_per_pass):
        years = pending_years[start : start + years_per_pass]
        _publish_ledger(ledger.corrected_ledger(census, years), output_dir, years)
        for year in years:
            marker_dir.write_json(f"{year}.json", {"school_year": year})
    return read_published(spark, f"{output_dir}/cells", PUBLISHED_CELL_SCHEMA)


def questionnaire_rejects(
    spark: SparkSession,
    source: Source,
    year: int = REPORTING_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Write and return skipped record counts by sheet and reason."""
    tables = read_tables(
        spark, source, "enrolment", "assignments", "staff", "schools", year=year
    )
    reject_counts = ledger.rejects(
        ledger.corrected_ledger(ledger.CensusTables(*tables), year)
    )
    path = f"{resolve_output_folder(spark, target, 'questionnaire')}/rejects"
    return filter_years(publish(reject_counts, path, years=[year]), year)


def questionnaire_reconciliation(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Reconcile the corrected and literal counts cell by cell."""
    return comparisons.reconcile(
        *ledger.corrected_and_literal_ledgers(_read_census(spark, source), year)
    )


def questionnaire_year_changes(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compare each cell with the previous year and flag changes that need an explanation."""
    two_year_ledger = ledger.corrected_ledger(
        _read_census(spark, source, year), [year - 1, year]
    )
    return comparisons.year_on_year(two_year_ledger, year)


def questionnaire_grid_export(
    spark: SparkSession,
    source: Source,
    year: int = REPORTING_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Export one year's sheets as CSV grids for a spreadsheet and read their cells back."""
    cells = ledger.cells(
        ledger.corrected_ledger(_read_census(spark, source, year), year)
    )
    path = (
        f"{resolve_output_folder(spark, target, 'questionnaire')}/questionnaire_grids"
    )
    return export_national_grids(checkpoint(cells), path, year)


def district_questionnaires(
    spark: SparkSession,
    source: Source,
    year: int = REPORTING_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Write all eight sheets for each district. District counts sum to the national totals."""
    census = _read_census(spark, source, year)
    cells = ledger.cells(ledger.district_ledger(census, year), ["district"])
    path = f"{resolve_output_folder(spark, target, 'questionnaire')}/district_cells"
    return filter_years(publish(cells, path, years=[year]), year)


def header_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Check the template for missing, repeated and shadowed headings before an export."""
    return template.check_headers(*read_tables(spark, source, "enrolment", "headers"))


def school_age_sheets(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write sheet A3 for every school and year, so that each school can confirm its figures."""
    sheets = schools.build_school_age_sheets(
        *read_tables(spark, source, "enrolment", "headers")
    )
    return publish(
        sheets,
        f"{resolve_output_folder(spark, target, 'questionnaire')}/school_age_sheets",
    )


def students_by_sector(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count students by level, sector and sex (sheet A2) and log skipped counts by reason."""
    tables = read_tables(spark, source, "enrolment", "headers", year=year)
    return _log_skips_and_get_counts(reports.students_by_sector(*tables, year))


def students_by_age(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count students by level, age band and sex (sheet A3) and log skipped counts by reason."""
    tables = read_tables(spark, source, "enrolment", "headers", year=year)
    return _log_skips_and_get_counts(reports.students_by_age(*tables, year))


def primary_by_grade_age(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count primary students by grade, age band and sex (sheet A5)."""
    tables = read_tables(spark, source, "enrolment", "headers", year=year)
    return reports.primary_by_grade_age(*tables, year).counts()


def lower_secondary_by_grade_age(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count lower secondary students by grade, age band and sex (sheet A6)."""
    tables = read_tables(spark, source, "enrolment", "headers", year=year)
    return reports.lower_secondary_by_grade_age(*tables, year).counts()


def repeaters_by_grade(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count repeaters by broad level, class and sex (sheet A7)."""
    return reports.repeaters_by_grade(
        read_table(spark, source, "enrolment", year), year
    ).counts()


def new_entrants_by_age(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count new entrants to primary and lower secondary by age band and sex (sheet A8)."""
    return reports.new_entrants_by_age(
        read_table(spark, source, "enrolment", year), year
    ).counts()


def teachers_by_sector(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count assignments (not teachers) by overlapping level group, sector and sex (sheet A10)."""
    tables = read_tables(spark, source, "assignments", "staff", "schools", "headers")
    return reports.teachers_by_sector(*tables, year).counts()


def qualified_teachers(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count qualified teachers' assignments by overlapping level group and sex (sheet A12)."""
    tables = read_tables(spark, source, "assignments", "staff", "headers")
    return reports.qualified_teachers(*tables, year).counts()


def students_by_sector_literal(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Build sheet A2, counting each record once per distinct name its class has in any year."""
    tables = read_tables(spark, source, "enrolment", "headers")
    return reports.students_by_sector_literal(*tables, year).counts()


def students_by_age_literal(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Build sheet A3, counting a student with k records in the year k squared times."""
    tables = read_tables(spark, source, "enrolment", "headers")
    return reports.students_by_age_literal(*tables, year).counts()


def repeaters_by_grade_literal(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Build sheet A7, counting each repeater under every level they have in the year."""
    enrolment = read_table(spark, source, "enrolment")
    return reports.repeaters_by_grade_literal(enrolment, year).counts()


def new_entrants_by_age_literal(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR
) -> DataFrame:
    """Build sheet A8 with fan-out across each entrant's records and levels, and age row overflow."""
    enrolment = read_table(spark, source, "enrolment")
    return reports.new_entrants_by_age_literal(enrolment, year).counts()


def _read_census(
    spark: SparkSession, source: Source, year: int | None = None
) -> ledger.CensusTables:
    return ledger.CensusTables(
        *read_tables(spark, source, *ledger.CensusTables._fields, year=year)
    )


def _publish_ledger(
    lines: DataFrame,
    output_dir: str,
    years: Sequence[int],
    require_headers: bool = False,
) -> DataFrame:
    """Checkpoint the ledger, write its three output tables and return the cells for ``years``."""
    spark = lines.sparkSession
    lines = checkpoint(lines)
    if require_headers and (missing := ledger.unplaced(lines).first()):
        raise SchemaMismatch(f"sheet {missing.sheet} has no header {missing.label!r}")
    # Each (year, sheet) partition has only a few hundred cells, so write it as a single file.
    partitioned_cells = ledger.cells(
        lines.repartition(len(layout.SHEETS), *BY_YEAR_AND_SHEET)
    )
    cells, _, _ = run_concurrently(
        spark,
        lambda: publish(
            partitioned_cells, f"{output_dir}/cells", BY_YEAR_AND_SHEET, years
        ),
        lambda: publish(ledger.rejects(lines), f"{output_dir}/rejects", years=years),
        lambda: publish(ledger.unplaced(lines), f"{output_dir}/unplaced", years=years),
    )
    return filter_years(cells, years)


def _log_skips_and_get_counts(report: reports.Report) -> DataFrame:
    report = replace(report, lines=checkpoint(report.lines))
    for year, sheet, reason, count in report.skipped().collect():
        log.warning("sheet %s of %d skips %d records: %s", sheet, year, count, reason)
    return report.counts()
