"""Student counts by stage of schooling and by class.

Where supported, ``literal=True`` reproduces the counts of a self-join of the enrolment table, in
which each record counts once per matching row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ages import census_age
from rollbook.functions.codes import IS_MALE_OR_FEMALE, IS_NEW_ENTRANT, IS_REPEATER
from rollbook.functions.levels import STAGES
from rollbook.functions.text import all_not_null
from rollbook.operators.counting import crosstab_by_sex, join_counts, roll_up, count_by
from rollbook.operators.years import Years, filter_years
from rollbook.plans.questionnaire.literal import ages_by_student

_STAGE = f"{STAGES.level()} AS level"
_GENDER = f"IF({IS_MALE_OR_FEMALE}, gender, NULL) AS gender"


def stage_enrolment_by_type(enrolment: DataFrame, years: Years) -> DataFrame:
    """Count records with a non-null class by stage, school type and gender, sorted by stage."""
    with_class = filter_years(enrolment, years).where(all_not_null("class_code"))
    return count_by(with_class, "school_year", _STAGE, "school_type", "gender").orderBy(
        "level"
    )


def class_age_crosstab(
    enrolment: DataFrame, class_levels: DataFrame, year: int, literal: bool = False
) -> DataFrame:
    """Count males and females by class, official name and age. A class appears once per name."""
    current = filter_years(enrolment, year)
    keys = ["school_year", "class_code"]
    if literal:
        class_counts = count_by(current, "student_id", *keys, _GENDER)
        joined = join_counts(
            class_counts, ages_by_student(enrolment, year), "student_id"
        )
        counts = roll_up(joined, *keys, "gender", "age")
    else:
        counts = count_by(current, *keys, "gender", f"{census_age()} AS age")
    named = join_counts(
        counts, count_by(class_levels, "class_code", "class_name"), "class_code"
    )
    order_by = ["class_code", "class_name", "age"]
    return crosstab_by_sex(
        named, ["school_year", _STAGE, *order_by], weight="n"
    ).orderBy(*order_by)


def repeaters_crosstab(enrolment: DataFrame, years: Years) -> DataFrame:
    """Count male and female repeaters by class."""
    repeaters = filter_years(enrolment, years).where(IS_REPEATER)
    return crosstab_by_sex(repeaters, ["school_year", "class_code"])


def stage_crosstab(enrolment: DataFrame, year: int, literal: bool = False) -> DataFrame:
    """Count males and females by stage."""
    current = filter_years(enrolment, year)
    if not literal:
        return crosstab_by_sex(current, ["school_year", _STAGE])
    with_student_id = current.where(all_not_null("student_id"))
    return (
        crosstab_by_sex(with_student_id, ["student_id", "school_year", _STAGE])
        .selectExpr(
            "school_year",
            "level",
            "sum(male) OVER (PARTITION BY student_id) AS male",
            "sum(female) OVER (PARTITION BY student_id) AS female",
        )
        .groupBy("school_year", "level")
        .agg(F.sum("male").alias("male"), F.sum("female").alias("female"))
    )


def new_entrants_by_class(
    enrolment: DataFrame, year: int, literal: bool = False
) -> DataFrame:
    """Count new entrants with a birth date by class, sorted by class. Counts may be zero."""
    entrants = filter_years(enrolment, year).where(IS_NEW_ENTRANT)
    keys = ["school_year", "class_code"]
    if not literal:
        return (
            entrants.groupBy(*keys).agg(F.count("dob").alias("n")).orderBy("class_code")
        )
    dob_counts = enrolment.groupBy("student_id").agg(F.count("dob").alias("n"))
    joined = join_counts(
        count_by(entrants, "student_id", *keys), dob_counts, "student_id"
    )
    return roll_up(joined, *keys).orderBy("class_code")
