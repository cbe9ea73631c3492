"""Enrolment spells and transfers between schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import all_not_null
from rollbook.operators.counting import roll_up, count_by
from rollbook.operators.histories import build_student_transitions


def spells(enrolment: DataFrame) -> DataFrame:
    """Return each student's spells of consecutive school years, with the gap before each spell.

    A placeholder student id can appear at every school, which would skew a window over all of a
    student's records. Instead, spells are computed per school, aggregated to one row where their
    years match, and only then merged across schools. A school counts towards a spell unless the
    student already attended it earlier in that spell.
    """
    school_spells = (
        _school_spells(enrolment)
        .groupBy("student_id", "since", "till", "previous_till")
        .agg(
            F.count("school_id").alias("n_schools"),
            F.max("top_class").alias("top_class"),
        )
    )
    window = "PARTITION BY student_id ORDER BY since"
    max_prior_end = (
        f"max(till) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        school_spells.selectExpr("*", f"since - 1L - {max_prior_end} AS missed")
        .selectExpr(
            "*", f"max(IF(missed <= 0, NULL, since)) OVER ({window}) AS first_year"
        )
        .groupBy("student_id", "first_year")
        .agg(
            F.max("till").alias("last_year"),
            F.expr("try_cast(max(IF(missed > 0, missed, NULL)) AS INT) AS years_away"),
            F.expr("sum(IF(previous_till >= first_year, 0, n_schools)) AS n_schools"),
            F.max("top_class").alias("top_class"),
        )
    )


def _school_spells(enrolment: DataFrame) -> DataFrame:
    """Return one row per spell of consecutive years for each student and school."""
    over_clause = "OVER (PARTITION BY student_id, school_id ORDER BY school_year)"
    is_consecutive = "previous_year + 1L = school_year"
    return (
        enrolment.where(all_not_null("student_id", "school_year"))
        .groupBy("student_id", "school_id", "school_year")
        .agg(F.max("class_code").alias("top_class"))
        .selectExpr("*", f"lag(school_year) {over_clause} AS previous_year")
        .selectExpr(
            "*", f"max(IF({is_consecutive}, NULL, school_year)) {over_clause} AS since"
        )
        .groupBy("student_id", "school_id", "since")
        .agg(
            F.max("school_year").alias("till"),
            F.expr(
                "max(IF(school_year = since, previous_year, NULL)) AS previous_till"
            ),
            F.max("top_class").alias("top_class"),
        )
    )


def feeder_flows(enrolment: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each school's ``top_n`` destinations, with their share of its outgoing transfers.

    A student's school for a year is taken from their latest record in that year.
    """
    valid_records = enrolment.where(all_not_null("school_id"))
    transitions = build_student_transitions(
        valid_records, "struct(recorded_at, school_id)"
    )
    transfer_counts = count_by(
        transitions.where("state.school_id != next_state.school_id"),
        "state.school_id AS from_school_id",
        "next_state.school_id AS to_school_id",
    )
    departures = roll_up(transfer_counts, "from_school_id").withColumnRenamed(
        "n", "departures"
    )
    # Spark applies the top-N limit within each partition before shuffling for this window.
    rank_window = Window.partitionBy("from_school_id").orderBy(
        F.desc("n"), "to_school_id"
    )
    return (
        transfer_counts.withColumn("position", F.row_number().over(rank_window))
        .where(f"position <= {top_n}")
        .join(departures, "from_school_id")
        .selectExpr(
            "from_school_id",
            "position",
            "to_school_id",
            "n AS n_moves",
            "n / departures AS share",
        )
    )
