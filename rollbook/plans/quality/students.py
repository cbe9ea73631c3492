"""Consistency checks across each student's records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import IS_NEW_ENTRANT, IS_REPEATER
from rollbook.functions.text import case_when, all_not_null
from rollbook.operators.counting import roll_up, count_by
from rollbook.operators.groups import with_group_totals


def identity_conflicts(enrolment: DataFrame) -> DataFrame:
    """Return students with multiple genders or birth dates, and the most frequent value of each.

    Ties are broken by the lowest value.
    """
    combinations = count_by(
        enrolment.where(all_not_null("student_id")), "student_id", "gender", "dob"
    )
    # Most students have a single combination, so compute the mode only for the rest.
    ambiguous_students = (
        combinations.groupBy("student_id")
        .agg(F.expr("sum(n) AS n_rows"), F.expr("count(*) AS n_combinations"))
        .where("n_combinations > 1")
    )
    value_counts = combinations.join(ambiguous_students, "student_id").selectExpr(
        "student_id",
        "n_rows",
        "stack(2, gender, NULL, NULL, dob) AS (gender, dob)",
        "n",
    )
    return (
        roll_up(value_counts, "student_id", "n_rows", "gender", "dob")
        .groupBy("student_id", "n_rows")
        .agg(
            F.count("gender").alias("n_genders"),
            F.count("dob").alias("n_dobs"),
            F.expr(
                "min(IF(gender IS NULL, NULL, struct(-n, gender))).gender AS best_gender"
            ),
            F.expr("min(IF(dob IS NULL, NULL, struct(-n, dob))).dob AS best_dob"),
        )
        .where("n_genders > 1 OR n_dobs > 1")
    )


def audit_status(enrolment: DataFrame) -> DataFrame:
    """Count records by ``declared`` status and the status ``observed`` in the student's history.

    Pre-aggregating by year, class and status keeps the window partition small for any student id.
    """
    record_counts = count_by(
        enrolment.where(all_not_null("student_id", "school_year", "class_code")),
        "student_id",
        "school_year",
        "class_code",
        f"IF({IS_REPEATER} OR {IS_NEW_ENTRANT}, status, 'other') AS declared",
    )
    window = "PARTITION BY student_id ORDER BY year"
    with_history = record_counts.selectExpr(
        "*", "CAST(school_year AS BIGINT) AS year"
    ).selectExpr(
        "*",
        f"max(class_code) OVER ({window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS last_class",
        f"min(school_year) OVER ({window}) AS first_year",
    )
    observed_status = case_when(
        [
            ("class_code = last_class", "'repeated'"),
            ("class_code > last_class", "'promoted'"),
            ("class_code < last_class", "'demoted'"),
            ("first_year < school_year", "'returned'"),
        ],
        "'first_seen'",
    )
    return roll_up(
        with_history, "school_year", "declared", f"{observed_status} AS observed"
    )


def reissued_ids(enrolment: DataFrame) -> DataFrame:
    """Link an id last seen in one year to an id first seen in the next, by school, dob and gender.

    Only one-to-one matches are linked, so candidates are counted instead of joined pairwise.
    """
    match_columns = ["school_id", "dob", "gender"]
    spans = (
        enrolment.where(all_not_null("student_id", "school_year"))
        .groupBy("student_id", *match_columns)
        .agg(F.min("school_year").alias("since"), F.max("school_year").alias("till"))
    )
    spans_with_bounds = with_group_totals(
        spans, ["student_id"], {"first_year": "min(since)", "last_year": "max(till)"}
    )
    endpoints = spans_with_bounds.where(all_not_null(*match_columns)).selectExpr(
        *match_columns,
        """stack(2,
            till + 1L, IF(till = last_year, student_id, NULL), NULL,
            since + 0L, NULL, IF(since = first_year, student_id, NULL)
        ) AS (year, leaver, newcomer)""",
    )
    return (
        endpoints.where("coalesce(leaver, newcomer) IS NOT NULL")
        .groupBy(*match_columns, "year")
        .agg(
            F.min("leaver").alias("old_student_id"),
            F.min("newcomer").alias("new_student_id"),
            F.expr("count(leaver) = 1 AND count(newcomer) = 1 AS is_certain"),
        )
        .where("is_certain")
        .selectExpr(
            "old_student_id", "new_student_id", "CAST(year AS INT) AS school_year"
        )
        .distinct()
    )
