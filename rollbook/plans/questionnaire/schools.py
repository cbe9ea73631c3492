"""Build school-level sheets for all schools in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ages import census_age
from rollbook.functions.levels import STUDENT_LEVELS
from rollbook.operators.counting import count_by
from rollbook.plans.questionnaire.layout import STUDENTS_BY_AGE
from rollbook.plans.questionnaire.records import add_derived_columns
from rollbook.plans.questionnaire.template import get_header_columns


def build_school_age_sheets(enrolment: DataFrame, headers: DataFrame) -> DataFrame:
    """Build sheet A3 cells by school and year. Records with a null school form their own group.

    Pre-aggregating raw codes by school would barely reduce the row count, so each record is mapped
    to its cell first and only cell counts are shuffled. Grouping by cell also limits skew from
    large schools.
    """
    sheet = STUDENTS_BY_AGE
    records = add_derived_columns(
        enrolment.selectExpr("*", f"{census_age()} AS age"), sheet
    )
    cell_counts = count_by(
        records.where(f"{sheet.reason} IS NULL"),
        "school_id",
        "school_year",
        "student_level AS heading",
        f"{sheet.cell_row} AS cell_row",
    )
    # Safe to broadcast: at most one row for each of the six levels.
    header_lookup = get_header_columns(headers).where(
        (F.col("sheet") == sheet.name) & F.col("heading").isin(STUDENT_LEVELS.levels)
    )
    return cell_counts.join(F.broadcast(header_lookup), "heading", "left").selectExpr(
        "school_id",
        "school_year",
        "heading AS level",
        "cell_row",
        "header_col AS cell_col",
        "n AS cell_value",
    )
