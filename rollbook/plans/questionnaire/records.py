"""Pre-aggregated counts that feed the sheets. Each record counts once, without deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.ages import census_age
from rollbook.functions.codes import IS_MALE_OR_FEMALE, IS_QUALIFIED
from rollbook.functions.levels import TEACHER_LEVELS
from rollbook.operators.counting import count_by
from rollbook.operators.pairing import join_schools, join_staff
from rollbook.plans.questionnaire.layout import Sheet


def students(enrolment: DataFrame, *sheets: Sheet, by: Sequence[str] = ()) -> DataFrame:
    """Count records by year, the ``by`` columns and the raw codes the sheets require.

    This is the only step that processes every record. The codes have low cardinality, so the
    shuffle is small, and levels, bands and cells are computed once per combination.
    """
    required_cols = dict.fromkeys(column for sheet in sheets for column in sheet.needs)
    group_exprs = [
        f"{census_age()} AS age" if column == "age" else column
        for column in required_cols
    ]
    return count_by(enrolment, *by, "school_year", *group_exprs)


def teachers(assignments: DataFrame, staff: DataFrame, schools: DataFrame) -> DataFrame:
    """Count assignments of teachers recorded as male or female, with school type (sheet A10)."""
    eligible_staff = staff.where(IS_MALE_OR_FEMALE)
    joined = join_staff(assignments, eligible_staff, TEACHER_LEVELS, ["school_id"])
    return join_schools(joined, schools)


def tally_qualified_teachers(assignments: DataFrame, staff: DataFrame) -> DataFrame:
    """Count assignments of qualified teachers (sheet A12)."""
    return join_staff(assignments, staff.where(IS_QUALIFIED), TEACHER_LEVELS)


def tally_teacher_sheets(
    assignments: DataFrame, staff: DataFrame, schools: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the counts for sheets A10 and A12 in a single staff join, tagged by ``for_sheet``.

    ``school_id`` is set to null for A12, so that duplicate school rows do not inflate its counts.
    """
    joined = join_staff(
        assignments,
        staff,
        TEACHER_LEVELS,
        ["school_id", *by],
        ["gender", "teaching_qual"],
    )
    tagged_counts = joined.selectExpr(
        "* EXCEPT (school_id, teaching_qual)",
        f"""stack(2, 'A10', {IS_MALE_OR_FEMALE}, school_id, 'A12', {IS_QUALIFIED}, NULL)
            AS (for_sheet, belongs, school_id)""",
    )
    return join_schools(tagged_counts.where("belongs").drop("belongs"), schools)


def add_derived_columns(counts: DataFrame, *sheets: Sheet) -> DataFrame:
    """Add each sheet's derived columns, computed from the raw codes in ``counts``."""
    derived = {name: expr for sheet in sheets for name, expr in sheet.derived.items()}
    return counts.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in derived.items())
    )
