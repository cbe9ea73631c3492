"""Enrolment projection by school and class, based on historical transition rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import all_not_null
from rollbook.operators.counting import count_by
from rollbook.operators.groups import with_group_totals
from rollbook.operators.histories import build_student_transitions
from rollbook.operators.joins import splittable_join
from rollbook.operators.years import years_with_successor, is_in_years, distinct_years
from rollbook.sources.workspace import stage

_PLACE = ("school_id", "class_code")
_DESTINATION = ("to_school_id", "to_class_code")


def project_enrolment(enrolment: DataFrame, years_ahead: int = 5) -> DataFrame:
    """Project ``n_expected`` per school and class for the years after the latest year in the data.

    A student's state is a (school, class) pair: their highest class, with ties broken by highest
    school id. Each year, a state receives its average intake plus inflows from all states at the
    pooled historical rates. This is a sparse matrix-vector product. Both operands grow with the
    number of schools, so each step is a join. Returns no rows unless the data has two consecutive
    years to estimate rates from.
    """
    valid_records = enrolment.where(all_not_null("student_id", "school_year", *_PLACE))
    years = distinct_years(valid_records)
    base_years = years_with_successor(years)
    latest_years = years[-1:] if base_years else []
    rates = stage(_transition_rates(valid_records, base_years, latest_years), "routes")

    # Each step adds a column. Self-loops carry the earlier columns forward, so each step is
    # referenced only once and the query plan stays linear.
    projected = rates.where("is_loop").selectExpr(*_PLACE, "present AS n_0")
    for step in range(1, years_ahead + 1):
        projected = (
            splittable_join(rates, projected, _PLACE)
            .groupBy(*(F.expr(f"to_{key} AS {key}") for key in _PLACE))
            .agg(
                *(
                    F.expr(f"max(IF(is_loop, n_{prev}, 0)) AS n_{prev}")
                    for prev in range(1, step)
                ),
                F.expr(f"sum(n_{step - 1} * rate + intake) AS n_{step}"),
            )
        )
    start_year = max(latest_years, default=0)
    stack_args = ", ".join(
        f"{start_year + step}, n_{step}" for step in range(1, years_ahead + 1)
    )
    return (
        projected.selectExpr(
            *_PLACE, f"stack({years_ahead}, {stack_args}) AS (school_year, n_expected)"
        )
        .where("n_expected > 0")
        .select("school_year", *_PLACE, "n_expected")
    )


def _transition_rates(
    records: DataFrame, base_years: list[int], latest_years: list[int]
) -> DataFrame:
    """Compute the ``rate`` of each observed transition between (school, class) states.

    Each state also has a self-loop row with its ``intake`` and current enrolment (``present``).
    """
    transitions = build_student_transitions(records, "struct(class_code, school_id)")
    flows = count_by(
        transitions,
        *(f"state.{key} AS {key}" for key in _PLACE),
        *(f"next_state.{key} AS to_{key}" for key in _PLACE),
        f"{is_in_years(base_years)} AS is_observed",
        f"is_arrival AND {is_in_years(year + 1 for year in base_years)} AS is_intake",
        f"{is_in_years(latest_years)} AS is_present",
    )
    count_columns = ("moved", "observed", "arrived", "present")
    transition_and_self_loop = f"""stack(2,
        to_school_id, to_class_code, n, 0L, 0L, 0L,
        school_id, class_code, 0L, IF(is_observed, n, 0), IF(is_intake, n, 0), IF(is_present, n, 0)
    ) AS ({", ".join(_DESTINATION + count_columns)})"""
    transition_counts = (
        flows.selectExpr(*_PLACE, transition_and_self_loop)
        .where(all_not_null("to_school_id"))
        .groupBy(*_PLACE, *_DESTINATION)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in count_columns))
    )
    return with_group_totals(
        transition_counts, _PLACE, {"exposure": "sum(observed)"}
    ).selectExpr(
        *_PLACE,
        *_DESTINATION,
        "school_id = to_school_id AND class_code = to_class_code AS is_loop",
        "IF(moved = 0, 0, moved / exposure) AS rate",
        f"arrived / {max(len(base_years), 1)} AS intake",
        "present",
    )
