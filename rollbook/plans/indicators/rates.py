"""Enrolment rates relative to the school-age population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import codes
from rollbook.functions.ages import census_age, has_census_day
from rollbook.functions.levels import STAGES
from rollbook.functions.text import Sql, case_when, all_not_null, string_literal
from rollbook.operators.joins import salted_join
from rollbook.operators.pairing import school_districts

# Official age range (inclusive) for each stage, measured on census day.
OFFICIAL_AGES = {
    "PRESCHOOL": (3, 5),
    "PRIMARY": (6, 11),
    "LOWER SECONDARY": (12, 13),
    "UPPER SECONDARY": (14, 18),
}

_GROUP = ("district", "school_year", "level", "sex")


def enrolment_rates(
    enrolment: DataFrame, schools: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute net and gross enrolment rates by district, year, stage and sex.

    Both rates divide by the stage's official-age population and are null if it is zero. The gross
    rate counts all distinct students; the net rate counts only those of official age. Students are
    attributed to their school's district and residents to their home district, so either rate can
    exceed 1.
    """
    is_valid = f"{all_not_null('level', 'sex')} AND {has_census_day()}"
    records = enrolment.where(all_not_null("student_id")).selectExpr(
        *("student_id", "school_id", "school_year"),
        f"{STAGES.level()} AS level",
        f"{codes.sex()} AS sex",
        f"{STAGES.level()} = {_official_stage(census_age())} AS is_official_age",
    )
    # The distinct count needs the district first, so salt the join to handle large-school skew.
    students = (
        salted_join(records.where(is_valid), school_districts(schools), "school_id")
        .groupBy(*_GROUP, "student_id")
        .agg(F.expr("IF(bool_or(is_official_age), 1L, 0L) AS n_official_age"))
        .selectExpr(*_GROUP, "1L AS n_enrolled", "n_official_age", "0L AS n_population")
    )
    residents = (
        population.selectExpr(
            "*", f"{_official_stage('age')} AS level", f"{codes.sex()} AS sex"
        )
        .where(is_valid)
        .selectExpr(*_GROUP, "0L", "0L", "greatest(residents, 0L)")
    )
    count_columns = ("n_enrolled", "n_official_age", "n_population")
    return (
        students.union(residents)
        .groupBy(*_GROUP)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .selectExpr(
            "*",
            "try_divide(n_official_age, n_population) AS net_rate",
            "try_divide(n_enrolled, n_population) AS gross_rate",
        )
    )


def _official_stage(age: Sql) -> Sql:
    return case_when(
        (f"{age} BETWEEN {min_age} AND {max_age}", string_literal(stage))
        for stage, (min_age, max_age) in OFFICIAL_AGES.items()
    )
