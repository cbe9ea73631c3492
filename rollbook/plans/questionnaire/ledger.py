"""Build the questionnaire as a single ledger that accounts for every in-scope record.

Each ledger line has ``school_year``, ``sheet``, ``reason``, ``heading``, ``cell_row``, ``cell_col``
and ``n``. Lines with a ``reason`` are rejects, lines with a ``cell_col`` contribute to a cell, and
the rest are counts whose heading is missing from the template.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import Sql, string_literal
from rollbook.operators.counting import roll_up
from rollbook.operators.pairing import with_district
from rollbook.operators.years import Years, filter_years
from rollbook.plans.questionnaire import layout, literal, records
from rollbook.plans.questionnaire.layout import Sheet
from rollbook.plans.questionnaire.template import resolve_cell_columns
from rollbook.session import run_concurrently
from rollbook.sources.workspace import checkpoint

CELL_KEY = ("school_year", "sheet", "cell_row", "cell_col")
_LINE_KEY = (*CELL_KEY, "reason", "heading")


class CensusTables(NamedTuple):
    """Input tables for the questionnaire. ``headers`` is not required to compute rejects."""

    enrolment: DataFrame
    assignments: DataFrame
    staff: DataFrame
    schools: DataFrame
    headers: DataFrame | None = None


class CensusCounts(NamedTuple):
    """Pre-aggregated student and teaching assignment counts that feed all eight sheets."""

    students: DataFrame
    teachers: DataFrame


def corrected_ledger(census: CensusTables, years: Years) -> DataFrame:
    """Build the ledger of all eight sheets for the given years, scanning each table once."""
    return aggregate_entries(
        _corrected_entries(_count_census(census, years)), census.headers
    )


def district_ledger(census: CensusTables, years: Years) -> DataFrame:
    """Build the corrected ledger for each ``district``.

    Records are pre-aggregated by school before the district join to limit skew: even the largest
    school contributes at most one row per combination of codes.
    """

    def aggregate_by_district(counts: DataFrame) -> DataFrame:
        school_counts = counts.drop("school_id").withColumnRenamed(
            "counted_at", "school_id"
        )
        group_cols = [
            name for name in school_counts.columns if name not in ("school_id", "n")
        ]
        return roll_up(
            with_district(school_counts, census.schools), "district", *group_cols
        )

    keyed_census = census._replace(
        enrolment=census.enrolment.withColumn("counted_at", F.col("school_id")),
        assignments=census.assignments.withColumn("counted_at", F.col("school_id")),
    )
    district_counts = CensusCounts(
        *map(aggregate_by_district, _count_census(keyed_census, years, ["counted_at"]))
    )
    return aggregate_entries(
        _corrected_entries(district_counts, ["district"]), census.headers, ["district"]
    )


def literal_ledger(census: CensusTables, year: int) -> DataFrame:
    """Build the ledger of all eight sheets using literal counting."""
    students, teachers = _count_census(census, year)
    counts = CensusCounts(checkpoint(students), teachers)
    return aggregate_entries(
        _literal_entries(counts, census.enrolment, year), census.headers
    )


def corrected_and_literal_ledgers(
    census: CensusTables, year: int
) -> tuple[DataFrame, DataFrame]:
    """Build the year's corrected and literal ledgers from shared student and teacher counts."""
    students, teachers = _count_census(census, year)
    group_cols = [name for name in teachers.columns if name not in ("school_id", "n")]
    counts = CensusCounts(
        *run_concurrently(
            students.sparkSession,
            lambda: checkpoint(students),
            lambda: checkpoint(roll_up(teachers, *group_cols)),
        )
    )
    return (
        aggregate_entries(_corrected_entries(counts), census.headers),
        aggregate_entries(
            _literal_entries(counts, census.enrolment, year), census.headers
        ),
    )


def build_entries(
    counts: DataFrame, sheets: Sequence[Sheet], by: Sequence[str] = ()
) -> DataFrame:
    """Explode counts into ledger entries for each sheet in one pass, keeping the ``by`` columns."""
    entries_expr = f"inline(array({', '.join(map(_entry_struct, sheets))}))"
    return (
        records.add_derived_columns(counts, *sheets)
        .selectExpr(*by, "school_year", "n", entries_expr)
        .where("is_covered")
        .selectExpr(
            *by,
            "school_year",
            "sheet",
            "reason",
            "explode_outer(IF(reason IS NULL, headings, NULL)) AS heading",
            "IF(reason IS NULL, cell_row, NULL) AS cell_row",
            "IF(reason IS NULL, cell_col, NULL) AS cell_col",
            "n",
        )
    )


def aggregate_entries(
    entries: Sequence[DataFrame], headers: DataFrame | None, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate entries into ledger lines and resolve their cell columns from the template."""
    return resolve_cell_columns(
        roll_up(reduce(DataFrame.union, entries), *by, *_LINE_KEY), headers
    )


def cells(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the counts mapped to each cell into its ``cell_value``."""
    resolved_lines = ledger.where("cell_col IS NOT NULL")
    return resolved_lines.groupBy(*by, *CELL_KEY).agg(F.sum("n").alias("cell_value"))


def rejects(ledger: DataFrame) -> DataFrame:
    """Return skipped record counts by sheet and reason."""
    return ledger.where("reason IS NOT NULL").select(
        "school_year", "sheet", "reason", "n"
    )


def unplaced(ledger: DataFrame) -> DataFrame:
    """Return the headings missing from the template, with the counts left without a cell."""
    unresolved_lines = ledger.where("reason IS NULL AND cell_col IS NULL")
    return roll_up(unresolved_lines, "school_year", "sheet", "heading AS label")


def _entry_struct(sheet: Sheet) -> Sql:
    return f"""struct(
        {string_literal(sheet.name)} AS sheet,
        {sheet.covers} AS is_covered,
        {sheet.reason} AS reason,
        {sheet.headings} AS headings,
        {sheet.cell_row} AS cell_row,
        {sheet.cell_col or "CAST(NULL AS INT)"} AS cell_col
    )"""


def _count_census(
    census: CensusTables, years: Years, by: Sequence[str] = ()
) -> CensusCounts:
    enrolment = filter_years(census.enrolment, years)
    assignments = filter_years(census.assignments, years)
    return CensusCounts(
        records.students(enrolment, *layout.STUDENT_SHEETS, by=by),
        records.tally_teacher_sheets(assignments, census.staff, census.schools, by),
    )


def _corrected_entries(counts: CensusCounts, by: Sequence[str] = ()) -> list[DataFrame]:
    teacher_sheets = _restrict_to_tagged_rows(
        layout.TEACHERS_BY_SECTOR, layout.QUALIFIED_TEACHERS
    )
    return [
        build_entries(counts.students, layout.STUDENT_SHEETS, by),
        build_entries(counts.teachers, teacher_sheets, by),
    ]


def _literal_entries(
    counts: CensusCounts, enrolment: DataFrame, year: int
) -> list[DataFrame]:
    self_join_sheets = _restrict_to_tagged_rows(
        layout.STUDENTS_BY_AGE, literal.REPEATERS, literal.NEW_ENTRANTS
    )
    teacher_sheets = _restrict_to_tagged_rows(
        literal.TEACHERS_BY_SECTOR, layout.QUALIFIED_TEACHERS
    )
    return [
        build_entries(
            literal.multiply_by_class_name_count(counts.students, enrolment),
            [layout.STUDENTS_BY_SECTOR],
        ),
        build_entries(
            literal.tally_self_join_sheets(enrolment, year), self_join_sheets
        ),
        build_entries(counts.students, layout.GRADE_SHEETS),
        build_entries(counts.teachers, teacher_sheets),
    ]


def _restrict_to_tagged_rows(*sheets: Sheet) -> list[Sheet]:
    """Return a copy of each sheet restricted to rows whose ``for_sheet`` tag matches its name."""
    return [
        replace(
            sheet, covers=f"for_sheet = {string_literal(sheet.name)} AND {sheet.covers}"
        )
        for sheet in sheets
    ]
