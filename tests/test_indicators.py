"""Tests for indicators and flows, using cases small enough to verify by hand."""

from __future__ import annotations

import pytest

from rollbook.plans.flows import grades, projection, schools
from rollbook.plans.indicators import ages, totals
from rollbook.plans.staffing import mobility
from tests.support import assert_rows, table


def test_proration_allocates_by_largest_remainder_then_youngest_age():
    birth_dates = ["2007-06-01", "2006-06-01", *["2005-06-01"] * 2, None, None]
    rows = [(1, dob) for dob in birth_dates] + [(2, None)]
    enrolment = table("enrolment", "class_code dob", rows, school_year=2014, gender="F")

    assert_rows(
        ages.prorate_unknown_ages(enrolment),
        "class_code age n_known n_added",
        [(1, 6, 1, 1), (1, 7, 1, 0), (1, 8, 2, 1), (2, None, 0, 1)],
    )


def test_subtotal_counts_distinct_students_across_sectors():
    rows = [(1, 1), (1, 2), (None, 2)]
    enrolment = table(
        "enrolment",
        "student_id school_type",
        rows,
        school_year=2014,
        class_code=1,
        gender="M",
    )

    assert_rows(
        totals.with_all_subtotals(enrolment).where("level = 'ALL' AND sex = 'M'"),
        "sector n_rows n_students",
        [("Public", 1, 1), ("Private", 2, 1), ("ALL", 3, 1)],
    )


def test_reconstructed_cohort_applies_repetition_and_promotion_rates():
    rows = [(1, 2014, 1), (1, 2015, 1), (2, 2014, 1), (2, 2015, 2)]
    transitions = grades.class_transitions(
        table("enrolment", "student_id school_year class_code", rows)
    )

    assert_rows(
        grades.reconstruct_cohorts(transitions, steps=2),
        "class_code student_years arrivals",
        [(1, 1000 + 500 + 250, 1000), (2, 500 + 250, 500 + 250)],
    )


def test_reconstructed_cohort_starts_in_first_class_even_if_empty():
    rows = [(1, 2014, 5), (1, 2015, 6)]
    transitions = grades.class_transitions(
        table("enrolment", "student_id school_year class_code", rows)
    )
    assert_rows(grades.reconstruct_cohorts(transitions), "*", [(2014, 1, 1000, 1000)])


def test_counts_distinct_schools_per_enrolment_spell():
    rows = [(2010, 1), (2011, 2), (2012, 1), (2012, None), (2015, 1), (2016, 1)]
    enrolment = table("enrolment", "school_year school_id", rows, student_id=1)

    assert_rows(
        schools.spells(enrolment),
        "first_year last_year years_away n_schools",
        [(2010, 2012, None, 2), (2015, 2016, 2, 1)],
    )


@pytest.mark.parametrize(
    ("later", "expected"),
    [(2015, [(2016, 1, 1), (2016, 2, 0.5), (2017, 1, 1), (2017, 2, 0.5)]), (2016, [])],
)
def test_projection_requires_two_consecutive_years(later, expected):
    rows = [(1, 2014, 1), (2, 2014, 1), (1, later, 2), (3, later, 1)]
    enrolment = table(
        "enrolment", "student_id school_year class_code", rows, school_id=1
    )

    projected = projection.project_enrolment(enrolment, years_ahead=2)
    assert_rows(projected, "school_year class_code n_expected", expected)


def test_schools_sharing_teachers_cluster_transitively_within_each_year():
    rows = [
        (1, 3, 2014),
        (1, 2, 2014),
        (2, 2, 2014),
        (2, 1, 2014),
        (3, 4, 2014),
        (1, 3, 2015),
    ]
    assignments = table("assignments", "staff_id school_id school_year", rows)

    assert_rows(
        mobility.find_shared_teacher_clusters(assignments),
        "school_year school_id cluster_id n_schools n_teachers",
        [(2014, school, 1, 3, 2) for school in (1, 2, 3)]
        + [(2014, 4, 4, 1, 1), (2015, 3, 3, 1, 1)],
    )
