"""Sampling for on-site verification of the census."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.text import all_not_null
from rollbook.operators.groups import sample_per_group
from rollbook.operators.years import filter_years


def verification_sample(
    enrolment: DataFrame,
    year: int,
    seed: int,
    students_per_draw: int = 20,
    min_size: int = 5,
) -> DataFrame:
    """Draw a simple random sample of each school's students. Weights sum to the school's roll."""
    sampling_frame = filter_years(enrolment, year).where(
        all_not_null("school_id", "student_id")
    )
    sample_size = f"least(group_size, greatest({min_size}, (group_size + {students_per_draw - 1}) DIV {students_per_draw}))"
    return sample_per_group(
        sampling_frame, ["school_id"], "student_id", sample_size, seed
    ).selectExpr(
        "school_id",
        "CAST(draw AS INT) AS draw",
        "student_id",
        "group_size AS n_students",
        "group_size / quota AS weight",
    )
