"""Per-sheet reports as tidy tables, with the target cell for each count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.operators.counting import roll_up
from rollbook.operators.years import Years, filter_years
from rollbook.plans.questionnaire import layout, literal, records
from rollbook.plans.questionnaire.layout import Sheet
from rollbook.plans.questionnaire.template import resolve_cell_columns


@dataclass(frozen=True)
class Report:
    """Aggregated lines for one sheet. Each in-scope record is either counted or skipped."""

    sheet: Sheet
    lines: DataFrame

    def counts(self) -> DataFrame:
        """Return the year, sheet dimensions, ``n``, ``cell_row`` and ``cell_col`` of counted lines."""
        return self.lines.where("reason IS NULL").selectExpr(
            "school_year",
            f"heading AS {self.sheet.heading}",
            *self.sheet.dimensions,
            "n",
            "cell_row",
            "cell_col",
        )

    def skipped(self) -> DataFrame:
        """Return skipped record counts, one row per year and reason."""
        return self.lines.where("reason IS NOT NULL").select(
            "school_year", "sheet", "reason", "n"
        )


def build_report(
    counts: DataFrame, sheet: Sheet, headers: DataFrame | None = None
) -> Report:
    """Build a sheet's report from counts. Without ``headers``, template-based columns stay null."""
    column_exprs = {
        **sheet.dimensions,
        "cell_row": sheet.cell_row,
        "cell_col": sheet.cell_col or "CAST(NULL AS INT)",
    }
    entries = (
        records.add_derived_columns(counts, sheet)
        .where(sheet.covers)
        .selectExpr("*", f"{sheet.reason} AS reason")
        .selectExpr(
            "school_year",
            f"'{sheet.name}' AS sheet",
            "reason",
            f"explode_outer(IF(reason IS NULL, {sheet.headings}, NULL)) AS heading",
            *(
                f"IF(reason IS NULL, {expr}, NULL) AS {name}"
                for name, expr in column_exprs.items()
            ),
            "n",
        )
    )
    lines = roll_up(entries, "school_year", "sheet", "reason", "heading", *column_exprs)
    return Report(sheet, resolve_cell_columns(lines, headers))


def students_by_sector(
    enrolment: DataFrame, headers: DataFrame, years: Years
) -> Report:
    """Count students by level, sector and sex (sheet A2)."""
    return _build_student_report(enrolment, years, layout.STUDENTS_BY_SECTOR, headers)


def students_by_age(enrolment: DataFrame, headers: DataFrame, years: Years) -> Report:
    """Count students by level, age band and sex (sheet A3)."""
    return _build_student_report(enrolment, years, layout.STUDENTS_BY_AGE, headers)


def primary_by_grade_age(
    enrolment: DataFrame, headers: DataFrame, years: Years
) -> Report:
    """Count primary students by grade, age band and sex (sheet A5)."""
    return _build_student_report(enrolment, years, layout.PRIMARY_GRADES, headers)


def lower_secondary_by_grade_age(
    enrolment: DataFrame, headers: DataFrame, years: Years
) -> Report:
    """Count lower secondary students by grade, age band and sex (sheet A6)."""
    return _build_student_report(
        enrolment, years, layout.LOWER_SECONDARY_GRADES, headers
    )


def repeaters_by_grade(enrolment: DataFrame, years: Years) -> Report:
    """Count repeaters by broad level, class and sex (sheet A7)."""
    return _build_student_report(enrolment, years, layout.REPEATERS)


def new_entrants_by_age(enrolment: DataFrame, years: Years) -> Report:
    """Count new entrants to any class of a level by level, age band and sex (sheet A8)."""
    return _build_student_report(enrolment, years, layout.NEW_ENTRANTS)


def teachers_by_sector(
    assignments: DataFrame,
    staff: DataFrame,
    schools: DataFrame,
    headers: DataFrame,
    years: Years,
) -> Report:
    """Count assignments (not teachers) by overlapping level group, sector and sex (sheet A10)."""
    counts = records.teachers(filter_years(assignments, years), staff, schools)
    return build_report(counts, layout.TEACHERS_BY_SECTOR, headers)


def qualified_teachers(
    assignments: DataFrame, staff: DataFrame, headers: DataFrame, years: Years
) -> Report:
    """Count qualified teachers' assignments (not teachers) by level group and sex (sheet A12)."""
    counts = records.tally_qualified_teachers(filter_years(assignments, years), staff)
    return build_report(counts, layout.QUALIFIED_TEACHERS, headers)


def students_by_sector_literal(
    enrolment: DataFrame, headers: DataFrame, year: int
) -> Report:
    """Build sheet A2 using literal counting."""
    return build_report(
        literal.students_by_sector(enrolment, year), layout.STUDENTS_BY_SECTOR, headers
    )


def students_by_age_literal(
    enrolment: DataFrame, headers: DataFrame, year: int
) -> Report:
    """Build sheet A3 using literal counting."""
    return build_report(
        literal.students_by_age(enrolment, year), layout.STUDENTS_BY_AGE, headers
    )


def repeaters_by_grade_literal(enrolment: DataFrame, year: int) -> Report:
    """Build sheet A7 using literal counting."""
    return build_report(literal.repeaters(enrolment, year), literal.REPEATERS)


def new_entrants_by_age_literal(enrolment: DataFrame, year: int) -> Report:
    """Build sheet A8 using literal counting."""
    return build_report(
        literal.tally_new_entrants(enrolment, year), literal.NEW_ENTRANTS
    )


def _build_student_report(
    enrolment: DataFrame, years: Years, sheet: Sheet, headers: DataFrame | None = None
) -> Report:
    return build_report(
        records.students(filter_years(enrolment, years), sheet), sheet, headers
    )
