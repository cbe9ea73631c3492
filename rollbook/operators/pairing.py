"""Join teaching assignments to the staff and school tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import IS_QUALIFIED
from rollbook.functions.levels import LevelScheme
from rollbook.operators.counting import join_counts, roll_up, count_by
from rollbook.operators.groups import HOT_GROUP_ROWS
from rollbook.operators.joins import lookup_join, splittable_join


def join_staff(
    assignments: DataFrame,
    staff: DataFrame,
    scheme: LevelScheme,
    by: Sequence[str] = (),
    staff_columns: Sequence[str] = ("gender",),
    how: str = "inner",
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Count assignments by year, ``level``, the assignment columns in ``by`` and ``staff_columns``.

    An assignment counts once per matching staff row. Both tables are aggregated before the join, so
    an id duplicated on both sides multiplies counts rather than rows. The staff table grows with
    the system and is broadcast only while it is small. Otherwise, ids that are still skewed after
    aggregation, such as a placeholder or null id used at every school, are salted.
    """
    if how == "inner":
        assignments = assignments.where("staff_id IS NOT NULL")
    counts = count_by(
        assignments, "staff_id", "school_year", f"{scheme.level()} AS level", *by
    )
    return join_counts(
        # Using the same filters and referencing ``n`` lets hot key detection reuse the join's scan.
        counts.where("n > 0"),
        count_by(staff, "staff_id", *staff_columns),
        ["staff_id"],
        how,
        partial(lookup_join, hot_group_rows=hot_group_rows),
    ).drop("staff_id")


def join_schools(counts: DataFrame, schools: DataFrame) -> DataFrame:
    """Add ``school_type`` to counts, counting once per matching school row; null if unmatched."""
    by_school = roll_up(counts, *(name for name in counts.columns if name != "n"))
    return join_counts(
        by_school, count_by(schools, "school_id", "school_type"), "school_id", "left"
    )


def with_qualification(df: DataFrame, staff: DataFrame) -> DataFrame:
    """Add ``is_qualified``, true if any matching staff row is qualified. Preserves row count."""
    qualified = (
        staff.where(IS_QUALIFIED)
        .selectExpr("staff_id", "true AS is_qualified")
        .distinct()
    )
    return splittable_join(df, qualified, ["staff_id"], "left").fillna(
        {"is_qualified": False}
    )


def school_districts(schools: DataFrame) -> DataFrame:
    """Return one ``district`` per school, taking the first by name if there are several."""
    return schools.groupBy("school_id").agg(F.min("district").alias("district"))


def with_district(counts: DataFrame, schools: DataFrame) -> DataFrame:
    """Add ``district`` to per-school counts. Preserves row count."""
    return splittable_join(counts, school_districts(schools), ["school_id"], "left")
