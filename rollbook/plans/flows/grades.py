"""Grade progression metrics. A student's class in a given year is their highest class that year."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import IS_NEW_ENTRANT
from rollbook.functions.text import all_not_null
from rollbook.operators.counting import count_by
from rollbook.operators.histories import build_student_transitions
from rollbook.operators.years import years_with_successor, filter_years, distinct_years
from rollbook.sources.workspace import checkpoint

FIRST_PRIMARY_CLASS = 1

_ENTERS_PRIMARY = f"class_code = {FIRST_PRIMARY_CLASS} AND {IS_NEW_ENTRANT}"
_FIRST_ENTRY = f"min(IF({_ENTERS_PRIMARY}, school_year, NULL))"


def class_transitions(enrolment: DataFrame) -> DataFrame:
    """Count students by year, ``class_code`` and ``next_class`` (null for leavers).

    A year is excluded if there is no data for the following year.
    """
    transitions = build_student_transitions(
        enrolment.where(all_not_null("class_code")), "class_code"
    )
    transition_counts = checkpoint(
        count_by(
            transitions,
            "school_year",
            "state AS class_code",
            "next_state AS next_class",
        )
    )
    return filter_years(
        transition_counts, years_with_successor(distinct_years(transition_counts))
    )


def flow_rates(transition_counts: DataFrame) -> DataFrame:
    """Compute promotion, repetition and leaving rates by year and class."""
    return (
        transition_counts.groupBy("school_year", "class_code")
        .agg(
            F.expr("sum(n) AS n_students"),
            F.expr("sum(IF(next_class > class_code, n, 0)) AS n_promoted"),
            F.expr("sum(IF(next_class = class_code, n, 0)) AS n_repeated"),
            F.expr("sum(IF(next_class < class_code, n, 0)) AS n_demoted"),
            F.expr("sum(IF(next_class IS NULL, n, 0)) AS n_left"),
        )
        .selectExpr(
            "*",
            "n_promoted / n_students AS promotion_rate",
            "n_repeated / n_students AS repetition_rate",
            "n_left / n_students AS leaving_rate",
        )
    )


def reconstruct_cohorts(
    transition_counts: DataFrame, cohort_size: float = 1000, steps: int = 24
) -> DataFrame:
    """Simulate a synthetic cohort for each year, holding that year's transition rates constant.

    ``student_years`` is the total time the cohort spends in a class, and ``arrivals`` is the number
    of students who reach it. Each year's rates form a small class-by-class transition matrix whose
    size is independent of the number of students.
    """

    def simulate_cohort(year_table: pa.Table) -> pa.Table:
        # Prepend the first primary class so it has index 0, even in a year when it has no students.
        first_class = pa.array([FIRST_PRIMARY_CLASS], year_table["class_code"].type)
        codes = pa.concat_arrays(
            [
                first_class,
                *year_table["class_code"].chunks,
                *year_table["next_class"].chunks,
            ]
        )
        encoded_classes = codes.dictionary_encode(null_encoding="encode")
        origin, destination = np.split(encoded_classes.indices.to_numpy()[1:], 2)
        n_states = len(encoded_classes.dictionary)
        student_counts = year_table["n"].to_numpy()
        rates = student_counts / np.bincount(origin, student_counts, n_states)[origin]

        current_counts = np.zeros(n_states)
        current_counts[0] = cohort_size
        student_years = current_counts.copy()
        arrivals = current_counts.copy()
        for _ in range(steps):
            flows = current_counts[origin] * rates
            current_counts = np.bincount(destination, flows, n_states)
            student_years += current_counts
            arrivals += np.bincount(
                destination, flows * (origin != destination), n_states
            )
        return pa.table(
            {
                "school_year": pa.repeat(year_table["school_year"][0], n_states),
                "class_code": encoded_classes.dictionary,
                "student_years": student_years,
                "arrivals": arrivals,
            }
        )

    code_type = dict(transition_counts.dtypes)["class_code"]
    schema = f"school_year INT, class_code {code_type}, student_years DOUBLE, arrivals DOUBLE"
    cohorts = transition_counts.groupBy("school_year").applyInArrow(
        simulate_cohort, schema
    )
    return cohorts.where("class_code IS NOT NULL AND student_years > 0")


def survival(enrolment: DataFrame) -> DataFrame:
    """Compute yearly survival rates for each cohort of new entrants to the first primary class."""
    is_on_time = f"top_class >= {FIRST_PRIMARY_CLASS}L + school_year - cohort_year"
    # Keep students without a cohort for now, so the list of distinct years is complete.
    counts = checkpoint(
        enrolment.where(all_not_null("student_id", "school_year", "class_code"))
        .groupBy("student_id", "school_year")
        .agg(
            F.max("class_code").alias("top_class"),
            F.expr(f"{_FIRST_ENTRY} AS entry_year"),
        )
        .selectExpr(
            "*", "min(entry_year) OVER (PARTITION BY student_id) AS cohort_year"
        )
        .groupBy("cohort_year", "school_year")
        .agg(
            F.expr("count(*) AS n_enrolled"),
            F.expr(f"count_if({is_on_time}) AS n_on_time"),
        )
    )
    years = F.lit(distinct_years(counts)).cast("array<int>")
    return (
        counts.where("school_year = cohort_year")
        .select(
            "cohort_year",
            F.explode(years).alias("school_year"),
            F.col("n_enrolled").alias("cohort_size"),
        )
        .where("school_year >= cohort_year")
        .join(counts, ["cohort_year", "school_year"], "left")
        .fillna(0, ["n_enrolled", "n_on_time"])
        .selectExpr("*", "n_enrolled / cohort_size AS survival")
    )


def preschool_experience(enrolment: DataFrame) -> DataFrame:
    """Count first-time primary entrants by year and sex, with the share who attended preschool.

    Students enrolled in the first primary class or higher in an earlier year are not first-time
    entrants, regardless of their status. A student counts as male if any of their entry records is
    marked male. Preschool attendance requires a record in an earlier year, so the share is null
    for the register's first year.
    """
    is_preschool = f"class_code < {FIRST_PRIMARY_CLASS}"
    histories = (
        enrolment.where(all_not_null("student_id", "school_year", "class_code"))
        .groupBy("student_id")
        .agg(
            F.expr(f"{_FIRST_ENTRY} AS entry_year"),
            F.expr(
                f"min(IF({is_preschool}, NULL, school_year)) AS first_year_at_school"
            ),
            F.min("school_year").alias("first_year"),
            F.expr(f"bool_or(IF({_ENTERS_PRIMARY}, gender = 'M', NULL)) AS is_male"),
        )
    )
    # Aggregate non-entrants too, to find the register's first year without a second scan.
    entrant_counts = histories.groupBy(
        F.expr(
            "IF(entry_year = first_year_at_school, entry_year, NULL) AS school_year"
        ),
        F.expr("CASE is_male WHEN true THEN 'M' WHEN false THEN 'F' END AS sex"),
    ).agg(
        F.expr("count(*) AS n_entrants"),
        F.expr("count_if(first_year < entry_year) AS n_with_preschool"),
        F.min("first_year").alias("first_year"),
    )
    has_prior_year = "school_year > min(first_year) OVER ()"
    return entrant_counts.selectExpr(
        "* EXCEPT (first_year)",
        f"IF({has_prior_year}, n_with_preschool / n_entrants, NULL) AS preschool_share",
    ).where(all_not_null("school_year", "sex"))
