"""Impute census headcounts for schools with incomplete or missing student records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ages import has_census_day
from rollbook.functions.codes import IS_MALE_OR_FEMALE
from rollbook.functions.text import all_not_null

# A register is incomplete if it covers less than this percentage of the return's headcount.
MIN_ENTERED_PERCENT = 60

_CLASS_KEY = ("school_id", "school_year", "class_code")


def impute_census(enrolment: DataFrame, returns: DataFrame) -> DataFrame:
    """Return the headcount ``n`` and its ``source`` for each school, year, class and sex.

    All counts for a school and year share one source: the ``register``, or the school's ``return``
    if the register is incomplete. A year with neither is linearly ``interpolated`` if it lies
    between two years with data.

    Counts are aggregated first, so the window functions run over class totals, not student rows.
    """
    is_valid = f"{all_not_null(*_CLASS_KEY)} AND {has_census_day()}"
    register_counts = enrolment.where(f"{is_valid} AND {IS_MALE_OR_FEMALE}").selectExpr(
        *_CLASS_KEY, "gender AS sex", "1L AS entered", "0L AS returned"
    )
    return_counts = returns.where(is_valid).selectExpr(
        *_CLASS_KEY,
        "stack(2, 'M', 0L, male, 'F', 0L, female) AS (sex, entered, returned)",
    )
    year_window = "OVER (PARTITION BY school_id, school_year)"
    school_window = "PARTITION BY school_id ORDER BY school_year"
    preceding = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    observed = (
        register_counts.union(return_counts.where("returned > 0"))
        .groupBy(*_CLASS_KEY, "sex")
        .agg(F.sum("entered").alias("entered"), F.sum("returned").alias("returned"))
        .repartition("school_id")
        .selectExpr(
            "*",
            f"""100 * sum(entered) {year_window} < {MIN_ENTERED_PERCENT}BD * sum(returned) {year_window}
                AS falls_short""",
            f"coalesce(max(school_year) OVER ({school_window} {preceding}), school_year - 1) AS earlier",
            f"coalesce(min(school_year) OVER ({school_window} DESC {preceding}), school_year + 1) AS later",
        )
    )
    # A count has weight 1 in its own year, falling linearly to 0 at the adjacent observed years.
    adjacent_year = "IF(year < school_year, earlier, later)"
    weight = f"({adjacent_year} - year) / ({adjacent_year} - school_year)"
    source = (
        "IF(year != school_year, 'interpolated', IF(falls_short, 'return', 'register'))"
    )
    return (
        observed.selectExpr("*", "explode(sequence(earlier + 1, later - 1)) AS year")
        .selectExpr(
            *("school_id", "year AS school_year", "class_code", "sex"),
            f"{source} AS source",
            f"IF(falls_short, returned, entered) * ({weight}) AS n",
        )
        .where("n > 0")
        .groupBy(*_CLASS_KEY, "sex", "source")
        .agg(F.sum("n").alias("n"))
    )
