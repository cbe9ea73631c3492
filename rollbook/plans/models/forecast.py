"""Forecast each school's roll for the next year.

The forecast applies a growth rate to the latest roll and partly reverts it to the previous roll.
Both parameters are fitted separately for each segment (steady, new, dip and surge), because a dip
is often a temporary effect of incomplete data entry. The fit minimises absolute error, which is
more robust than least squares to outliers such as closures and mergers.
"""

from __future__ import annotations

import statistics

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import Sql, case_when
from rollbook.operators.counting import count_by
from rollbook.operators.histories import school_rolls
from rollbook.operators.years import filter_years, is_in_years
from rollbook.plans.models.evaluation import EvaluationResult
from rollbook.sources.workspace import stage

# Search grid from -1 (repeat the last change) to 1 (fully revert it).
REVERSION_FACTORS = [step / 10 for step in range(-10, 11)]

# Number of pseudo-observations with an unchanged roll added to each segment. The fewer real
# observations a segment has, the more its forecast shrinks towards no change.
PRIOR_SAMPLE_SIZE = 5

# A year-on-year roll ratio below DIP is a dip; one above SURGE is a surge.
DIP, SURGE = 0.75, 1.33

_ROLL_TREND = case_when(
    [
        ("previous_roll IS NULL", "'new'"),
        (f"roll < {DIP} * previous_roll", "'dip'"),
        (f"roll > {SURGE} * previous_roll", "'surge'"),
    ],
    "'steady'",
)
_FORECAST = (
    "greatest(0D, roll * (1 + growth) + pull * coalesce(previous_roll - roll, 0))"
)


def forecast_rolls(enrolment: DataFrame, year: int) -> EvaluationResult:
    """Forecast the next year's roll for each school with students in ``year``.

    The forecast year's data is used only for ``actual_roll``. The baseline predicts no change.
    """
    history = stage(_roll_history(enrolment, year), "rolls")
    comparable_years = _years_without_structural_break(history)
    history = history.withColumn(
        "previous_roll",
        F.expr(f"IF({is_in_years(comparable_years)}, previous_roll, roll)"),
    ).withColumn("situation", F.expr(_ROLL_TREND))
    training_data = filter_years(
        history, [target_year - 1 for target_year in comparable_years]
    )
    forecasts = stage(
        filter_years(history, year)
        .join(F.broadcast(_fit(training_data)), "situation", "left")
        .fillna(0.0, ["growth", "pull"])
        .selectExpr(
            "school_id",
            "roll AS last_roll",
            "next_roll AS actual_roll",
            f"{_FORECAST} AS predicted_roll",
        ),
        "forecasts",
    )
    errors = forecasts.selectExpr(
        "sum(abs(predicted_roll - actual_roll))", "sum(abs(last_roll - actual_roll))"
    ).first()
    return EvaluationResult(forecasts, "summed absolute error", *errors)


def _roll_history(enrolment: DataFrame, year: int) -> DataFrame:
    """Return each school's rolls up to ``year``, with ``previous_roll`` and ``next_roll``."""
    year_window = "OVER (PARTITION BY school_id ORDER BY school_year)"
    has_previous_year = f"lag(school_year) {year_window} = school_year - 1L"
    has_next_year = f"lead(school_year) {year_window} = school_year + 1L"
    return (
        school_rolls(enrolment.where(f"school_year <= {year + 1}"))
        .selectExpr(
            "*",
            f"IF({has_previous_year}, lag(roll) {year_window}, NULL) AS previous_roll",
            f"IF({has_next_year}, lead(roll) {year_window}, 0) AS next_roll",
        )
        .where(f"school_year <= {year}")
    )


def _years_without_structural_break(history: DataFrame) -> list[int]:
    """Return the years whose median year-on-year roll ratio is close to the typical ratio.

    An outlier year indicates a structural break in the register, not real change at the schools.
    """
    # Round to two decimals to keep the median's histogram small for any number of schools.
    medians = history.groupBy("school_year").agg(
        F.expr("median(bround(roll / previous_roll, 2))")
    )
    ratios = {year: ratio for year, ratio in medians.collect() if ratio is not None}
    typical = statistics.median([1, *ratios.values()])
    return [
        year
        for year, ratio in ratios.items()
        if DIP * typical <= ratio <= SURGE * typical
    ]


def _fit(training_data: DataFrame) -> DataFrame:
    """Fit ``growth`` and the reversion factor ``pull`` for all four segments in one pass.

    For a given reversion factor, each observation implies one growth rate, and the optimal rate is
    their weighted median. It is computed from a histogram with 0.001-wide bins and no fixed range.
    """
    # Noise in a roll scales with its square root, so divide errors by that to stop the largest
    # school from dominating the fit. Integer weights make the sums independent of row order.
    weight = "n * CAST(rint(100 * sqrt(roll)) AS BIGINT)"
    rate = "(outcome - pull * coalesce(previous_roll - roll, 0)) / roll - 1"
    window = "PARTITION BY situation, pull"
    return (
        count_by(training_data, "situation", "previous_roll", "roll", "next_roll")
        .selectExpr("*", f"explode({_double_array_sql(REVERSION_FACTORS)}) AS pull")
        .selectExpr("*", "stack(2, true, next_roll, false, roll) AS (is_real, outcome)")
        .groupBy(
            "situation",
            "pull",
            F.expr(f"CAST(rint(1000 * ({rate})) AS BIGINT) AS rate"),
        )
        .agg(
            F.expr("sum(IF(is_real, n, 0)) AS n"),
            F.expr(f"sum(IF(is_real, {weight}, 0)) AS real"),
            F.expr(f"sum(IF(is_real, 0, {weight})) AS imagined"),
        )
        .selectExpr(
            "*",
            f"real + imagined * {PRIOR_SAMPLE_SIZE} DIV sum(n) OVER ({window}) AS weight",
        )
        .selectExpr(
            "*",
            f"""2 * sum(weight) OVER ({window} ORDER BY rate) >= sum(weight) OVER ({window})
                AS is_past_half""",
        )
        .selectExpr("*", f"min(IF(is_past_half, rate, NULL)) OVER ({window}) AS median")
        .groupBy("situation", "pull", F.expr("median / 1000 AS growth"))
        .agg(F.expr("sum(weight * abs(rate - median)) AS error"))
        .groupBy("situation")
        .agg(F.expr("min(struct(error, abs(pull), abs(growth), growth, pull)) AS best"))
        .select("situation", "best.growth", "best.pull")
    )


def _double_array_sql(values: list[float]) -> Sql:
    return f"array({', '.join(f'{value}D' for value in values)})"
