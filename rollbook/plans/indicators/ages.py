"""Age distribution by class.

Each function pre-aggregates records by class and age before applying window functions, so window
partition size is bounded by the number of distinct ages rather than by the size of the class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import codes
from rollbook.functions.ages import age_in_days, census_age, has_census_day
from rollbook.functions.text import all_not_null
from rollbook.operators.counting import count_by

_CLASS = ("school_year", "class_code")
_IN_CLASS = "PARTITION BY school_year, class_code"
_SEX = f"{codes.sex()} AS sex"
_AGE = f"{census_age()} AS age"


def prorate_unknown_ages(enrolment: DataFrame) -> DataFrame:
    """Prorate records of unknown age across the known ages of the same class and sex.

    Uses the largest remainder method: each age gets the integer part of its quota, and the
    remaining units go to the largest remainders. Groups with no known age keep a null age.
    """
    window = f"{_IN_CLASS}, sex"
    counts = count_by(
        _filter_valid_records(enrolment, "gender"), *_CLASS, _SEX, _AGE
    ).selectExpr(
        *_CLASS,
        "sex",
        "age",
        "IF(age IS NULL, 0, n) AS n_known",
        f"sum(IF(age IS NULL, 0, n)) OVER ({window}) AS all_known",
        f"sum(IF(age IS NULL, n, 0)) OVER ({window}) AS all_unknown",
    )
    # Cast to decimal: the product of two counts can overflow 64 bits long before either count does.
    quota_numerator = "CAST(all_unknown AS DECIMAL(19)) * CAST(n_known AS DECIMAL(18))"
    unallocated = f"all_unknown - sum(whole_part) OVER ({window})"
    remainder_rank = f"row_number() OVER ({window} ORDER BY remainder DESC, age)"
    return (
        counts.where("age IS NOT NULL OR all_known = 0")
        .selectExpr(
            "*",
            f"IF(all_known = 0, all_unknown, {quota_numerator} DIV all_known) AS whole_part",
            f"try_mod({quota_numerator}, all_known) AS remainder",
        )
        .selectExpr(
            "*", f"whole_part + IF({remainder_rank} <= {unallocated}, 1, 0) AS n_added"
        )
        .selectExpr(
            *_CLASS, "sex", "age", "n_known", "n_added", "n_known + n_added AS n"
        )
    )


def over_age(enrolment: DataFrame, min_years_over: int = 2) -> DataFrame:
    """Count under-age and over-age students by class, sector and sex.

    Under-age is below the class's modal age; over-age is at least ``min_years_over`` above it.
    """
    sector = f"{codes.student_sector()} AS sector"
    return (
        count_by(
            _filter_valid_records(enrolment, "gender", "dob"),
            *_CLASS,
            sector,
            _SEX,
            _AGE,
        )
        .repartition(*_CLASS)
        .selectExpr("*", f"sum(n) OVER ({_IN_CLASS}, age) AS n_of_age")
        .selectExpr(
            "*", f"min_by(age, struct(-n_of_age, age)) OVER ({_IN_CLASS}) AS usual_age"
        )
        .groupBy(*_CLASS, "sector", "sex", "usual_age")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(IF(age < usual_age, n, 0)) AS n_under"),
            F.expr(f"sum(IF(age >= usual_age + {min_years_over}, n, 0)) AS n_over"),
        )
        .selectExpr("*", "n_over / n AS over_share")
    )


def age_percentiles(
    enrolment: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute percentiles of age in days for each class and year.

    Uses a histogram of birth dates, which is mergeable like a quantile sketch but exact.
    """
    return (
        count_by(
            _filter_valid_records(enrolment, "dob"), *_CLASS, "CAST(dob AS DATE) AS dob"
        )
        .selectExpr("*", f"{age_in_days()} AS days")
        .selectExpr(
            *_CLASS,
            "days",
            f"sum(n) OVER ({_IN_CLASS} ORDER BY days) AS n_so_far",
            f"sum(n) OVER ({_IN_CLASS}) AS n_in_class",
        )
        .groupBy(*_CLASS, F.expr("n_in_class AS n"))
        .agg(
            *(
                F.expr(
                    f"min(IF(100 * n_so_far >= {p} * n_in_class, days, NULL)) AS p{p}_days"
                )
                for p in percentiles
            )
        )
    )


def _filter_valid_records(enrolment: DataFrame, *required_columns: str) -> DataFrame:
    return enrolment.where(
        f"{has_census_day()} AND {all_not_null('class_code', *required_columns)}"
    )
