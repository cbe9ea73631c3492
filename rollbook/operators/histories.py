"""Track students across consecutive school years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import Sql, all_not_null

_STUDENT_HISTORY_WINDOW = "OVER (PARTITION BY student_id ORDER BY school_year)"


def build_student_transitions(enrolment: DataFrame, state: Sql) -> DataFrame:
    """Return one row per student and year with ``state``, ``next_state`` and ``is_arrival``.

    A year's state is the maximum of the expression over the student's rows, and must not be null.
    ``next_state`` is null if the student has no record in the next year, and ``is_arrival`` is true
    if they have none in the previous year. Rows are aggregated per year before the window, so even
    an id that accounts for a third of the register contributes only a few rows.
    """
    states = (
        enrolment.where(all_not_null("student_id", "school_year"))
        .groupBy("student_id", "school_year")
        .agg(F.expr(f"max({state}) AS state"))
    )
    has_next_year = f"lead(school_year) {_STUDENT_HISTORY_WINDOW} = school_year + 1L"
    return states.selectExpr(
        "*",
        f"IF({has_next_year}, lead(state) {_STUDENT_HISTORY_WINDOW}, NULL) AS next_state",
        f"lag(school_year) {_STUDENT_HISTORY_WINDOW} IS DISTINCT FROM school_year - 1L AS is_arrival",
    )


def school_rolls(enrolment: DataFrame) -> DataFrame:
    """Count distinct students per school and year as ``roll``."""
    return (
        enrolment.where(all_not_null("student_id", "school_id", "school_year"))
        .groupBy("school_id", "school_year")
        .agg(F.count_distinct("student_id").alias("roll"))
    )
