"""Tests for small-count suppression, verified by solving each table's totals as a linear system."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from rollbook.plans.indicators.jobs import small_count_suppression
from rollbook.plans.indicators.suppression import suppress_small_counts
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    get_sample_folder,
    table,
)

COUNTS_SQL = """
    SELECT school_id, school_year, class_code, coalesce(sex, 'ALL') AS sex, count(*) AS n
    FROM (SELECT *, CASE gender WHEN 'M' THEN 'M' ELSE 'F' END AS sex FROM enrolment)
    WHERE COLUMNS('school_id|school_year|class_code|gender') IS NOT NULL
    GROUP BY school_id, school_year, CUBE (class_code, sex)
"""


def find_recoverable_cells(cells, suppressed_cells):
    """Return the suppressed cells uniquely determined by the table's row and column totals."""
    constraints = [
        [
            (code == row_code) * (-1 if sex == "ALL" else 1)
            for code, sex in suppressed_cells
        ]
        for row_code in {code for code, _ in cells}
    ] + [
        [
            (sex == column) * (-1 if code is None else 1)
            for code, sex in suppressed_cells
        ]
        for column in ("M", "F", "ALL")
    ]
    mask = np.isclose(np.diag(np.linalg.pinv(constraints, 1e-9) @ constraints), 1)
    return {
        cell
        for cell, recoverable in zip(suppressed_cells, mask, strict=True)
        if recoverable
    }


def assert_safe_and_minimal(result_df):
    marks_by_table = defaultdict(dict)
    for row in result_df.collect():
        assert (row.mark == "small") == (row.n < 5)
        assert row.published == (row.n if row.mark == "shown" else None)
        marks_by_table[row.school_id, row.school_year][
            row.class_code, row.sex
        ] = row.mark
    for marks in marks_by_table.values():
        small_cells = {cell for cell, mark in marks.items() if mark == "small"}
        suppressed = [cell for cell, mark in marks.items() if mark != "shown"]
        assert not small_cells & find_recoverable_cells(marks, suppressed)
        for secondary_cell in set(suppressed) - small_cells:
            assert small_cells & find_recoverable_cells(
                marks, [cell for cell in suppressed if cell != secondary_cell]
            )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_published_tables_are_correct_safe_and_minimal(
    spark, awkward_source, tmp_path, tables
):
    source = get_sample_folder("sf0.01") if tables == "sample" else awkward_source
    result_df = small_count_suppression(spark, source, str(tmp_path))

    assert_matches_sql(result_df.drop("mark", "published"), COUNTS_SQL, source)
    assert_safe_and_minimal(result_df)
    public_df = spark.read.parquet(f"{tmp_path}/public_tables")
    assert public_df.columns == [
        "school_id",
        "class_code",
        "sex",
        "published",
        "school_year",
    ]
    assert collect_rows(public_df) == collect_rows(result_df.select(*public_df.columns))


def test_suppression_of_random_tables_is_safe_minimal_and_order_independent():
    rng = random.Random(0)
    rows = [
        (school_id, class_code, gender)
        for school_id in range(300)
        for class_code in range(rng.randint(1, 5))
        for gender in "MF"
        for _ in range(rng.choice([0, 1, 3, 5, 5, 8, 9]))
    ]
    forward_df, reversed_df = (
        suppress_small_counts(
            table(
                "enrolment",
                "school_id class_code gender",
                ordered_rows,
                school_year=2014,
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert_safe_and_minimal(forward_df)
    assert_rows(reversed_df, "*", collect_rows(forward_df))
