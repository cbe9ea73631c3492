"""Consistency checks for class codes and names across sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import codes, grades
from rollbook.functions.levels import SCHEMES, STUDENT_LEVELS
from rollbook.functions.text import all_not_null, string_literal
from rollbook.operators.counting import count_by
from rollbook.sources.workspace import checkpoint


def scheme_crosswalk(enrolment: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each class code in use with its level per scheme and its row count in each table."""
    class_codes = enrolment.selectExpr("class_code", "true AS is_student").union(
        assignments.selectExpr("class_code", "false")
    )
    return class_codes.groupBy("class_code").agg(
        *(
            F.expr(f"{scheme.level()} AS {name}_level")
            for name, scheme in SCHEMES.items()
        ),
        F.expr("count_if(is_student) AS n_enrolment"),
        F.expr("count_if(NOT is_student) AS n_assignments"),
    )


def name_conflicts(enrolment: DataFrame, class_levels: DataFrame) -> DataFrame:
    """Return class names that are unofficial or share their class code with another name."""
    names = checkpoint(
        enrolment.where(all_not_null("class_code"))
        .groupBy("class_code", "class_name")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.min("school_year").alias("first_year"),
            F.max("school_year").alias("last_year"),
        )
    )
    official_names = class_levels.selectExpr(
        "class_code AS code", "class_name AS name"
    ).distinct()
    return (
        names.join(count_by(names, "class_code"), "class_code")
        .join(
            official_names, F.expr("class_code = code AND class_name <=> name"), "left"
        )
        .selectExpr(
            "class_code",
            "class_name",
            "n AS n_names",
            "code IS NOT NULL AS is_official",
            "n_rows",
            "first_year",
            "last_year",
        )
        .where("n_names > 1 OR NOT is_official")
    )


def cross_sheet_differences(enrolment: DataFrame) -> DataFrame:
    """Return totals by school, year, level and sex that differ between sheets A2, A3 and A5 or A6.

    A record's class code and grade sheet may assign it to different levels, so both levels are
    counted in one aggregation and then exploded into rows.
    """
    grade_conditions = {
        "ISCED 1": grades.is_primary_grade(),
        "ISCED 24": grades.is_lower_secondary_grade(),
    }
    totals = ", ".join(f"""struct(
            {string_literal(level)} AS level,
            count_if(own_level = {string_literal(level)}) AS n_by_sector,
            count_if(own_level = {string_literal(level)} AND dob IS NOT NULL) AS n_by_age,
            count_if({is_grade} AND {codes.IS_MALE_OR_FEMALE}) AS n_by_grade
        )""" for level, is_grade in grade_conditions.items())
    return (
        enrolment.where(all_not_null("school_year", "gender"))
        .selectExpr(
            "*", f"{STUDENT_LEVELS.level()} AS own_level", f"{codes.sex()} AS sex"
        )
        .groupBy("school_id", "school_year", "sex")
        .agg(F.expr(f"array({totals}) AS totals"))
        .selectExpr("*", "inline(totals)")
        .where("n_by_sector != n_by_age OR n_by_sector != n_by_grade")
        .select(
            "school_id",
            "school_year",
            "level",
            "sex",
            "n_by_sector",
            "n_by_age",
            "n_by_grade",
        )
    )
