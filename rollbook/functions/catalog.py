"""Expose the census rules as SQL functions for analysts who write their own queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rollbook.functions import ages, codes, grades, levels, parsing

_CLASS_CODE = "class_code DECIMAL(18, 6)"

# Maps each function signature to its body.
SQL_FUNCTIONS = {
    **{
        f"{name}_level({_CLASS_CODE})": scheme.level()
        for name, scheme in levels.SCHEMES.items()
    },
    "level_groups(level STRING)": levels.level_groups(),
    "census_day(school_year INT)": ages.census_day(),
    "census_age(dob TIMESTAMP_NTZ, school_year INT)": ages.census_age(),
    "student_age_band(age INT)": ages.ALL_STUDENT_AGES.label(),
    "primary_age_band(age INT)": ages.PRIMARY_AGES.label(),
    "lower_secondary_age_band(age INT)": ages.LOWER_SECONDARY_AGES.label(),
    "entrant_age_band(age INT)": ages.ENTRANT_AGES.label(),
    "parse_age(age_text STRING)": parsing.parse_age(),
    "census_sex(gender STRING)": codes.sex(),
    "student_sector(school_type INT)": codes.student_sector(),
    "teacher_sector(school_type INT)": codes.teacher_sector(),
    "primary_grade(class_name STRING)": grades.primary_grade(),
    f"lower_secondary_grade({_CLASS_CODE})": grades.lower_secondary_grade(),
}


def register_functions(spark: SparkSession) -> None:
    """Register the temporary SQL functions. Spark inlines them, so they add no overhead."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
