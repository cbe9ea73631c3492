"""Approximate distinct student counts from mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import all_not_null

# 2^14 HyperLogLog registers give a standard error of 0.8%. Each sketch takes at most 16 KB, and
# much less for a small school.
SKETCH_BITS = 14


def build_student_sketches(enrolment: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of student ids and an exact ``n_rows`` count per school and year."""
    return (
        enrolment.where(all_not_null("student_id", "school_id", "school_year"))
        .groupBy("school_id", "school_year")
        .agg(
            F.hll_sketch_agg("student_id", SKETCH_BITS).alias("sketch"),
            F.expr("count(*) AS n_rows"),
        )
    )


def cumulative_students_served(sketches: DataFrame) -> DataFrame:
    """Compute cumulative distinct student estimates and record counts by school and year.

    Rows with a null ``school_id`` hold the totals across all schools.
    """
    all_schools = sketches.groupBy("school_year").agg(
        F.hll_union_agg("sketch").alias("sketch"), F.sum("n_rows").alias("n_rows")
    )
    window = Window.partitionBy("school_id").orderBy("school_year")
    return sketches.unionByName(all_schools, allowMissingColumns=True).select(
        "school_id",
        "school_year",
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "n_students"
        ),
        F.sum("n_rows").over(window).alias("n_rows"),
    )
