"""Teaching assignments by stage of schooling. These count assignments, not people."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.codes import IS_QUALIFIED
from rollbook.functions.levels import STAGES
from rollbook.operators.counting import roll_up
from rollbook.operators.pairing import join_schools, join_staff
from rollbook.operators.years import Years, filter_years


def stage_teachers(
    assignments: DataFrame, staff: DataFrame, schools: DataFrame, years: Years
) -> DataFrame:
    """Count assignments by stage, gender and school type. Unmatched staff or schools give nulls."""
    joined = join_staff(
        filter_years(assignments, years), staff, STAGES, ["school_id"], how="left"
    )
    counts = join_schools(joined, schools)
    return roll_up(counts, "school_year", "level", "gender", "school_type")


def stage_qualified_teachers(
    assignments: DataFrame,
    staff: DataFrame,
    years: Years,
    by: Sequence[str] = ("gender",),
) -> DataFrame:
    """Count qualified teachers' assignments by stage and the given staff columns."""
    qualified = staff.where(IS_QUALIFIED)
    counts = join_staff(
        filter_years(assignments, years), qualified, STAGES, staff_columns=by
    )
    return roll_up(counts, "school_year", "level", *by)
