"""Literal counting: reproduce the results of naive SQL joins on the register.

Questionnaires built with those joins count a record once per matching row (join fan-out) and map
some counts to the wrong row. This module reproduces those errors deliberately, so that a revised
figure can be traced back to the submitted one.

The fan-out is never materialised. Both sides are pre-aggregated to a few codes per student and
their counts multiplied, so a placeholder ID with a billion records does not skew the join.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import ages, codes
from rollbook.functions.levels import BROAD_LEVELS, ENTRY_LEVELS, LevelScheme
from rollbook.functions.text import Sql, all_not_null
from rollbook.operators.counting import join_counts, roll_up, count_by
from rollbook.operators.years import filter_years, is_in_years
from rollbook.plans.questionnaire import layout, records

# On these two sheets the level comes from the student, not from the record's own class.
REPEATERS = replace(layout.REPEATERS, derived={"broad_level": "level"})
NEW_ENTRANTS = replace(
    layout.NEW_ENTRANTS,
    derived={"entry_level": "level"},
    # Ages 2 to 24 each map to their own row, although the sheet only has rows for ages 4 to 18.
    dimensions={"age_band": ages.AgeBands(2, 24).label(), "sex": codes.sex()},
    cell_row=layout.row_at(
        "A8", f"IF(age BETWEEN 2 AND 24, age - 3, {ages.ENTRANT_AGES.position()})"
    ),
)

# Female teachers at public schools are counted in the male row.
TEACHERS_BY_SECTOR = replace(
    layout.TEACHERS_BY_SECTOR,
    cell_row=f"IF(school_type = 1, {layout.FIRST_ROW}, {layout.TEACHERS_BY_SECTOR.cell_row})",
)

_GENDER = f"{codes.sex()} AS gender"


def ages_by_student(enrolment: DataFrame, year: int) -> DataFrame:
    """Count records by student and by age in ``year``, derived from each record's birth date."""
    return count_by(enrolment, "student_id", _census_age_expr(year))


def levels_by_student(enrolment: DataFrame, scheme: LevelScheme) -> DataFrame:
    """Return the distinct levels for each student, including null."""
    return enrolment.selectExpr("student_id", f"{scheme.level()} AS level").distinct()


def students_by_sector(enrolment: DataFrame, year: int) -> DataFrame:
    """Count each record in ``year`` once per distinct name its class has in any year."""
    base_counts = records.students(
        filter_years(enrolment, year), layout.STUDENTS_BY_SECTOR
    )
    return multiply_by_class_name_count(base_counts, enrolment)


def multiply_by_class_name_count(counts: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Multiply counts by the number of distinct names each class has in the register."""
    name_counts = count_by(
        enrolment.select("class_code", "class_name").distinct(), "class_code"
    )
    return join_counts(counts, name_counts, "class_code")


def students_by_age(enrolment: DataFrame, year: int) -> DataFrame:
    """Count the year's records self-joined on ``student_id``, using the matched record's age."""
    year_records = filter_years(enrolment, year)
    class_counts = count_by(
        year_records, "student_id", "school_year", "class_code", _GENDER
    )
    joined = join_counts(
        class_counts, ages_by_student(year_records, year), "student_id"
    )
    return roll_up(joined, "school_year", "class_code", "gender", "age")


def repeaters(enrolment: DataFrame, year: int) -> DataFrame:
    """Count each repeater record under every level the student has in ``year``."""
    year_records = filter_years(enrolment, year)
    repeater_records = year_records.where(
        f"{codes.IS_REPEATER} AND {all_not_null('class_code')}"
    )
    class_counts = count_by(
        repeater_records, "student_id", "school_year", "status", "class_code", _GENDER
    )
    return class_counts.join(
        levels_by_student(year_records, BROAD_LEVELS), "student_id"
    )


def tally_new_entrants(enrolment: DataFrame, year: int) -> DataFrame:
    """Count entrant records joined to the student's levels in ``year`` and ages from all records."""
    year_records = filter_years(enrolment, year)
    entrant_records = year_records.where(codes.IS_NEW_ENTRANT)
    level_counts = count_by(
        entrant_records, "student_id", "school_year", "status", _GENDER
    ).join(levels_by_student(year_records, ENTRY_LEVELS), "student_id")
    return join_counts(level_counts, ages_by_student(enrolment, year), "student_id")


def tally_self_join_sheets(enrolment: DataFrame, year: int) -> DataFrame:
    """Compute the counts for sheets A3, A7 and A8 in a single join, tagged by ``for_sheet``.

    Each student's classes in ``year`` are joined to the ages from their records in all years. The
    sheets differ in how joined rows are weighted and which levels they are exploded across; A3
    keeps the record's own level.
    """
    records_with_id = enrolment.where(all_not_null("student_id"))
    status_expr = (
        f"IF({codes.IS_REPEATER} OR {codes.IS_NEW_ENTRANT}, status, NULL) AS status"
    )
    class_counts = count_by(
        filter_years(records_with_id, year),
        "student_id",
        "school_year",
        "class_code",
        _GENDER,
        status_expr,
    ).selectExpr(
        "*",
        f"collect_set({BROAD_LEVELS.level()}) OVER (PARTITION BY student_id) AS broad_levels",
        f"collect_set({ENTRY_LEVELS.level()}) OVER (PARTITION BY student_id) AS entry_levels",
    )
    age_counts = (
        records_with_id.groupBy("student_id", F.expr(_census_age_expr(year)))
        .agg(
            F.expr("count(*) AS ever"),
            F.expr(f"count_if({is_in_years(year)}) AS in_year"),
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY student_id ORDER BY age) AS turn"
        )
    )
    group_cols = ["school_year", "class_code", "gender", "status", "age"]
    unpivot_expr = """stack(3,
        'A3', array('own'), n_by_year,
        'A7', IF(class_code IS NULL, NULL, broad_levels), n_once,
        'A8', entry_levels, n_by_ever
    ) AS (for_sheet, levels, n)"""
    return (
        class_counts.join(age_counts, "student_id")
        .groupBy(*group_cols, "broad_levels", "entry_levels")
        .agg(
            F.expr("sum(n * in_year) AS n_by_year"),
            F.expr("sum(IF(turn = 1, n, 0)) AS n_once"),
            F.expr("sum(n * ever) AS n_by_ever"),
        )
        .selectExpr(*group_cols, unpivot_expr)
        .where("n > 0")
        .selectExpr("*", "explode(levels) AS level")
    )


def _census_age_expr(year: int) -> Sql:
    return f"{ages.census_age(school_year=str(int(year)))} AS age"
