"""Map the questionnaire template's headings to columns and validate them."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import grades
from rollbook.functions.levels import LEVEL_GROUPS, STUDENT_LEVELS
from rollbook.functions.text import ascii_lower, case_when, string_literal

_GROUP_HEADINGS = sorted(set(chain.from_iterable(LEVEL_GROUPS.values())))
_FIXED_HEADINGS = {
    "A2": STUDENT_LEVELS.levels,
    "A3": STUDENT_LEVELS.levels,
    "A10": _GROUP_HEADINGS,
    "A12": _GROUP_HEADINGS,
}


def get_header_columns(headers: DataFrame) -> DataFrame:
    """Return the lowest ``header_col`` for each ``sheet`` and ``heading``.

    Headings must match exactly. A substring match would put ``ISCED 2`` under ``ISCED 24+34``.
    """
    return headers.groupBy("sheet", F.expr("header_text AS heading")).agg(
        F.expr("min(cell_col) AS header_col")
    )


def resolve_cell_columns(lines: DataFrame, headers: DataFrame | None) -> DataFrame:
    """Fill null ``cell_col`` values from matching template headings, if ``headers`` is provided."""
    if headers is None:
        return lines
    return (
        lines.join(get_header_columns(headers), ["sheet", "heading"], "left")
        .withColumn("cell_col", F.expr("coalesce(cell_col, header_col)"))
        .drop("header_col")
    )


def check_headers(enrolment: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate each heading required by an export against the template.

    The ``verdict`` is ``missing``, ``repeated`` (found in multiple columns), ``shadowed`` (a
    case-insensitive substring search would match an earlier column) or ``ok``.
    """
    exact_match_col = "IF(header_text = label, cell_col, NULL)"
    is_substring_match = (
        f"contains({ascii_lower('header_text')}, {ascii_lower('label')})"
    )
    verdict_expr = case_when(
        [
            ("n_cols = 0", "'missing'"),
            ("n_cols > 1", "'repeated'"),
            ("loose_col < cell_col", "'shadowed'"),
        ],
        "'ok'",
    )
    return (
        _get_required_headings(enrolment)
        .join(headers, "sheet", "left")
        .groupBy("sheet", "label")
        .agg(
            F.expr(f"count(DISTINCT {exact_match_col}) AS n_cols"),
            F.expr(f"min({exact_match_col}) AS cell_col"),
            F.expr(f"min(IF({is_substring_match}, cell_col, NULL)) AS loose_col"),
        )
        .withColumn("verdict", F.expr(verdict_expr))
    )


def _get_required_headings(enrolment: DataFrame) -> DataFrame:
    is_primary = grades.is_primary_grade()
    grade_expr = (
        f"IF({is_primary}, {grades.primary_grade()}, {grades.lower_secondary_grade()})"
    )
    grade_headings = enrolment.where(
        f"{is_primary} OR {grades.is_lower_secondary_grade()}"
    ).selectExpr(f"IF({is_primary}, 'A5', 'A6') AS sheet", f"{grade_expr} AS label")
    fixed_values = ", ".join(
        f"({string_literal(sheet)}, {string_literal(label)})"
        for sheet, labels in _FIXED_HEADINGS.items()
        for label in labels
    )
    return grade_headings.union(
        enrolment.sparkSession.sql(f"VALUES {fixed_values}")
    ).distinct()
