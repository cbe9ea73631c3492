"""Build, parse and validate age-wise tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ages import census_age
from rollbook.functions.parsing import format_age, is_valid_age, parse_age
from rollbook.functions.text import case_when, all_not_null
from rollbook.operators.counting import crosstab_by_sex, roll_up, unpivot_sexes
from rollbook.operators.years import Years, filter_years
from rollbook.plans.questionnaire import layout, ledger

_CLASS_KEY = ("school_id", "school_year", "class_code")


def build_from_register(
    enrolment: DataFrame, years: Years, status: str | None = None
) -> DataFrame:
    """Build the age-wise table from student records, optionally filtered by status."""
    records = filter_years(enrolment, years)
    if status is not None:
        records = records.where(F.col("status") == status)
    keys = ["school_year", "class_code", "class_name"]
    return crosstab_by_sex(records, [*keys, f"{census_age()} AS age"]).selectExpr(
        *keys, f"{format_age()} AS age_text", "male", "female"
    )


def filter_invalid_ages(returns: DataFrame) -> DataFrame:
    """Return the rows whose age is neither a whole number nor explicitly marked unknown."""
    return returns.where(f"NOT {is_valid_age()}")


def to_long(returns: DataFrame) -> DataFrame:
    """Sum headcounts by school, year, class, integer age and sex, excluding invalid ages."""
    return roll_up(_heads(returns), *_CLASS_KEY, "age", "gender AS sex")


def build_grade_sheet_ledger(returns: DataFrame, headers: DataFrame) -> DataFrame:
    """Build the questionnaire ledger for sheets A5 and A6 from the rows with a valid age."""
    counts = roll_up(_heads(returns), "school_year", *layout.PRIMARY_GRADES.needs)
    return ledger.aggregate_entries(
        [ledger.build_entries(counts, layout.GRADE_SHEETS)], headers
    )


def compare_with_register(returns: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Compare each class's reported headcount with its register count, adding a ``verdict``.

    A union and a single aggregation replace a full outer join, leaving a missing side null.
    """
    reported = returns.selectExpr(
        *_CLASS_KEY, "coalesce(male, 0) + coalesce(female, 0) AS n_returned"
    )
    registered = enrolment.selectExpr(*_CLASS_KEY, "1L AS n_register")
    verdict_expr = case_when(
        [
            ("n_returned IS NULL", "'no_return'"),
            ("n_register IS NULL", "'no_register'"),
            ("n_returned > n_register", "'over'"),
            ("n_returned < n_register", "'under'"),
        ],
        "'equal'",
    )
    return (
        reported.unionByName(registered, allowMissingColumns=True)
        .where(all_not_null(*_CLASS_KEY))
        .groupBy(*_CLASS_KEY)
        .agg(
            F.sum("n_returned").alias("n_returned"),
            F.sum("n_register").alias("n_register"),
        )
        .selectExpr(
            "*", "n_returned - n_register AS difference", f"{verdict_expr} AS verdict"
        )
    )


def _heads(returns: DataFrame) -> DataFrame:
    return unpivot_sexes(
        returns.where(is_valid_age()).withColumn("age", F.expr(parse_age()))
    )
