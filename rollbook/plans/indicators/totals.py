"""Enrolment totals for the yearbook."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import codes
from rollbook.functions.levels import STAGES, STUDENT_LEVELS
from rollbook.functions.text import all_not_null, string_literal
from rollbook.operators.counting import count_by
from rollbook.operators.pairing import with_district
from rollbook.operators.ranges import match_range_rules

SUBTOTAL = "ALL"

_DIMENSIONS = {
    "level": STUDENT_LEVELS.levels,
    "sector": ["Public", "Private"],
    "sex": ["M", "F"],
}

# A record's index in the Cartesian product of the dimensions; null if it has no level.
_COMBINATION = f"4 * {STUDENT_LEVELS.position()} + IF(school_type = 1, 0, 2) + IF(gender = 'M', 0, 1)"


def with_all_subtotals(enrolment: DataFrame) -> DataFrame:
    """Count records and distinct students by year, level, sector and sex, with all subtotals.

    A cube with a distinct count would shuffle each student eight times. Instead, each combination
    of level, sector and sex is assigned a bit, and each student is shuffled once with a bitmask of
    their combinations. Each output row then counts the bitmasks that overlap its own.
    """
    records = enrolment.where(all_not_null("school_year", "gender")).selectExpr(
        "school_year", "student_id", f"shiftleft(1L, {_COMBINATION}) AS bits"
    )
    students = (
        records.where(all_not_null("student_id"))
        .groupBy("school_year", "student_id")
        .agg(F.bit_or("bits").alias("bits"))
    )
    mask_counts = count_by(
        records.selectExpr("school_year", "bits", "false AS is_student").union(
            students.selectExpr("school_year", "bits", "true")
        ),
        "school_year",
        "bits",
        "is_student",
    )
    return (
        mask_counts.selectExpr(
            "*",
            f"inline({_subtotal_masks_sql()}) AS ({', '.join(_DIMENSIONS)}, row_bits)",
        )
        .where("bits & row_bits != 0")
        .groupBy("school_year", *_DIMENSIONS)
        .agg(
            F.expr("sum(IF(is_student, 0, n)) AS n_rows"),
            F.expr("sum(IF(is_student, n, 0)) AS n_students"),
        )
    )


def by_custom_schemes(enrolment: DataFrame, rules: DataFrame) -> DataFrame:
    """Count total, male and female records by year and level for each scheme in the range rules."""
    class_counts = enrolment.groupBy("school_year", "class_code").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(gender = 'M') AS male"),
        F.expr("count_if(gender = 'F') AS female"),
    )
    return (
        match_range_rules(class_counts, rules)
        .groupBy("scheme", "school_year", "level")
        .agg(*(F.sum(name).alias(name) for name in ("n", "male", "female")))
    )


def by_district(enrolment: DataFrame, schools: DataFrame) -> DataFrame:
    """Compute gender parity, repeater share and private share by district, year and stage."""
    aggregations = {
        "n": "count(*)",
        "girls": "count_if(gender = 'F')",
        "boys": "count_if(gender = 'M')",
        "repeaters": f"count_if({codes.IS_REPEATER})",
        "private": f"count_if({codes.student_sector()} = 'Private')",
    }
    school_counts = (
        enrolment.selectExpr("*", f"{STAGES.level()} AS level")
        .where(all_not_null("school_year", "level"))
        .groupBy("school_id", "school_year", "level")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()))
    )
    return (
        with_district(school_counts, schools)
        .groupBy("district", "school_year", "level")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("try_divide(sum(girls), sum(boys)) AS girls_per_boy"),
            F.expr("sum(repeaters) / sum(n) AS repeater_share"),
            F.expr("sum(private) / sum(n) AS private_share"),
        )
        .withColumn(
            "repeater_rank",
            F.expr(
                "rank() OVER (PARTITION BY school_year, level ORDER BY repeater_share DESC)"
            ),
        )
    )


def _subtotal_masks_sql() -> str:
    """Build a SQL array of all cube rows, each with a bitmask of the combinations it covers."""
    combinations = list(product(*_DIMENSIONS.values()))
    rows = []
    for labels in product(*([*values, SUBTOTAL] for values in _DIMENSIONS.values())):
        mask = sum(
            1 << bit
            for bit, values in enumerate(combinations)
            if all(
                label in (value, SUBTOTAL)
                for label, value in zip(labels, values, strict=True)
            )
        )
        rows.append(f"({', '.join(map(string_literal, labels))}, {mask}L)")
    return f"array({', '.join(rows)})"
