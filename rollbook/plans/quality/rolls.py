"""Detect anomalous year-on-year changes in school rolls that need follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.histories import school_rolls
from rollbook.operators.years import years_with_successor, filter_years, distinct_years
from rollbook.sources.workspace import stage


def roll_swings(
    enrolment: DataFrame, min_students: int = 10, min_share: float = 0.25
) -> DataFrame:
    """Return the schools and years whose year-on-year change in roll meets both thresholds.

    A school with no records is treated as having a roll of 0, but only in years the register covers.
    """
    rolls = stage(school_rolls(enrolment), "rolls")
    comparable_years = [
        year + 1 for year in years_with_successor(distinct_years(rolls))
    ]
    stacked_rolls = rolls.selectExpr(
        "school_id",
        """stack(2, school_year, roll, 0L, try_add(school_year, 1), 0L, roll)
            AS (school_year, roll, previous_roll)""",
    )
    threshold = f"greatest({min_students}, {min_share} * previous_roll)"
    return (
        filter_years(stacked_rolls, comparable_years)
        .groupBy("school_id", "school_year")
        .agg(F.sum("previous_roll").alias("previous_roll"), F.sum("roll").alias("roll"))
        .where(f"abs(roll - previous_roll) >= {threshold}")
        .selectExpr("*", "try_divide(roll - previous_roll, previous_roll) AS growth")
    )
