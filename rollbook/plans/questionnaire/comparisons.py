"""Compare questionnaires cell by cell. A cell missing from either side is treated as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.plans.questionnaire.ledger import CELL_KEY


def reconcile(corrected: DataFrame, submitted: DataFrame) -> DataFrame:
    """Return each cell's value in both ledgers and the difference (submitted minus corrected)."""
    combined = corrected.selectExpr(*CELL_KEY, "n", "true AS is_corrected").union(
        submitted.selectExpr(*CELL_KEY, "n", "false")
    )
    return (
        combined.where("cell_col IS NOT NULL")
        .groupBy(*CELL_KEY)
        .agg(
            F.expr("sum(IF(is_corrected, n, 0)) AS corrected_value"),
            F.expr("sum(IF(is_corrected, 0, n)) AS literal_value"),
            F.expr("sum(IF(is_corrected, -n, n)) AS difference"),
        )
    )


def year_on_year(
    ledger: DataFrame, year: int, min_share: float = 0.1, min_z_score: float = 3
) -> DataFrame:
    """Compare each cell in ``year`` with the previous year, given a ledger that covers both.

    A cell ``needs_review`` if it changed by at least ``min_share`` of its previous value and the
    change is statistically significant. The standard deviation of the difference of two counts is
    about the square root of their sum, so the second check avoids flagging small cells every year.
    """
    is_large_change = f"abs(n_change) >= {min_share} * previous_value"
    is_significant = (
        f"abs(n_change) >= {min_z_score} * sqrt(previous_value + cell_value)"
    )
    return (
        ledger.where(f"cell_col IS NOT NULL AND school_year IN ({year - 1}, {year})")
        .groupBy("sheet", "cell_row", "cell_col")
        .agg(
            F.expr(f"sum(IF(school_year = {year}, 0, n)) AS previous_value"),
            F.expr(f"sum(IF(school_year = {year}, n, 0)) AS cell_value"),
            F.expr(f"sum(IF(school_year = {year}, n, -n)) AS n_change"),
        )
        .selectExpr(
            f"{year} AS school_year",
            "*",
            f"{is_large_change} AND {is_significant} AS needs_review",
        )
    )
