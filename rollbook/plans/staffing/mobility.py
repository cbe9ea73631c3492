"""Teacher turnover and clusters of schools that share teachers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import all_not_null
from rollbook.operators.components import connected_components
from rollbook.operators.counting import count_by
from rollbook.operators.groups import with_group_totals
from rollbook.operators.years import years_with_successor, filter_years, distinct_years
from rollbook.sources.workspace import stage

_TEACHER_SCHOOL_YEAR_KEY = ("staff_id", "school_id", "school_year")


def compute_turnover(assignments: DataFrame) -> DataFrame:
    """Count the teachers who stay, move, leave or arrive by the next year, per school and year.

    Each assignment is emitted twice: under its own year, and as next-year data under the previous
    year. A single aggregation then aligns consecutive years without a self-join.
    """
    valid_assignments = assignments.where(all_not_null(*_TEACHER_SCHOOL_YEAR_KEY))
    stacked = valid_assignments.selectExpr(
        "staff_id",
        "school_id",
        "stack(2, school_year, true, try_subtract(school_year, 1), false) AS (school_year, is_now)",
    )
    teacher_schools = (
        filter_years(stacked, years_with_successor(distinct_years(valid_assignments)))
        .groupBy(*_TEACHER_SCHOOL_YEAR_KEY)
        .agg(F.expr("bool_or(is_now) AS now"), F.expr("bool_or(NOT is_now) AS later"))
    )
    return (
        with_group_totals(
            teacher_schools,
            ["staff_id", "school_year"],
            {"teaches_later": "bool_or(later)"},
        )
        .groupBy("school_id", "school_year")
        .agg(
            F.expr("count_if(now) AS n_teachers"),
            F.expr("count_if(now AND later) AS n_stayed"),
            F.expr("count_if(NOT later AND teaches_later) AS n_moved"),
            F.expr("count_if(NOT teaches_later) AS n_left"),
            F.expr("count_if(NOT now) AS n_arriving"),
        )
        .where("n_teachers > 0")
        .selectExpr("*", "(n_moved + n_left) / n_teachers AS turnover")
    )


def find_shared_teacher_clusters(assignments: DataFrame) -> DataFrame:
    """Find each year's connected components of schools linked by shared teachers.

    Instead of pairwise edges, a teacher's schools each link to the one with the lowest ID
    (``home``). Counting teachers only at that school also counts each once per cluster.
    """
    teacher_schools = (
        assignments.where(all_not_null(*_TEACHER_SCHOOL_YEAR_KEY))
        .select(*_TEACHER_SCHOOL_YEAR_KEY)
        .distinct()
    )
    with_home = with_group_totals(
        teacher_schools, ["staff_id", "school_year"], {"home": "min(school_id)"}
    )
    edges = stage(
        count_by(with_home, "school_year", "school_id", "home"), "school_links"
    )

    clusters = connected_components(
        edges.selectExpr("school_year AS graph", "school_id AS a", "home AS b")
    ).selectExpr("CAST(graph AS INT) AS school_year", "node AS school_id", "component")
    schools = (
        edges.groupBy("school_year", "school_id")
        .agg(F.expr("sum(IF(school_id = home, n, 0)) AS at_home"))
        .join(clusters, ["school_year", "school_id"], "left")
        .selectExpr(
            "school_year",
            "school_id",
            "coalesce(component, school_id) AS cluster_id",
            "at_home",
        )
    )
    cluster_aggs = {"n_schools": "count(*)", "n_teachers": "sum(at_home)"}
    return with_group_totals(schools, ["school_year", "cluster_id"], cluster_aggs).drop(
        "at_home"
    )
