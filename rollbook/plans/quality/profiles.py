"""Column profiling and referential integrity checks for the source tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import string_literal
from rollbook.operators.counting import count_by


class ForeignKey(NamedTuple):
    """A key column in the source table that references the target table."""

    source: str
    target: str
    key: str


FOREIGN_KEYS = (
    ForeignKey("assignments", "staff", "staff_id"),
    ForeignKey("assignments", "schools", "school_id"),
    ForeignKey("assignments", "class_levels", "class_code"),
    ForeignKey("enrolment", "schools", "school_id"),
    ForeignKey("enrolment", "class_levels", "class_code"),
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and distinct counts, and its most frequent value's count."""
    frequencies = [
        _value_counts(table, columns).selectExpr(
            f"{string_literal(name)} AS table_name",
            "column_name",
            "value IS NULL AS is_null",
            "n",
        )
        for name, table in tables.items()
        for columns in _columns_by_type(table)
    ]
    # Add a zero null count for every column so that empty tables still appear in the output.
    zero_counts = ", ".join(
        f"({string_literal(name)}, {string_literal(column)}, true, 0L)"
        for name, table in tables.items()
        for column in table.columns
    )
    frequencies.append(frequencies[0].sparkSession.sql(f"VALUES {zero_counts}"))
    return (
        reduce(DataFrame.union, frequencies)
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(is_null, n, 0)) AS n_null"),
            F.expr("count_if(NOT is_null) AS n_distinct"),
            F.expr("max(IF(is_null, 0, n)) AS top_count"),
        )
    )


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count rows per foreign key and year whose join key is null, unmatched or would fan out."""
    results = []
    for fk in foreign_keys:
        source_counts = count_by(tables[fk.source], "school_year", fk.key)
        target_counts = count_by(tables[fk.target], fk.key).withColumnRenamed(
            "n", "matches"
        )
        results.append(
            source_counts.join(target_counts, fk.key, "left").selectExpr(
                f"{string_literal(fk.source)} AS source_table",
                f"{string_literal(fk.target)} AS target_table",
                "school_year",
                f"{fk.key} IS NULL AS is_null",
                "matches",
                "n",
            )
        )
    return (
        reduce(DataFrame.union, results)
        .groupBy("source_table", "target_table", "school_year")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(is_null, n, 0)) AS n_null"),
            F.expr("sum(IF(NOT is_null AND matches IS NULL, n, 0)) AS n_unmatched"),
            F.expr("sum(IF(matches > 1, n, 0)) AS n_multiplied"),
        )
    )


def _columns_by_type(table: DataFrame) -> list[list[str]]:
    """Group columns by data type so each group can be unpivoted without casting to string."""
    groups = defaultdict(list)
    for column, dtype in table.dtypes:
        groups[dtype].append(column)
    return list(groups.values())


def _value_counts(table: DataFrame, columns: list[str]) -> DataFrame:
    return count_by(
        table.unpivot([], columns, "column_name", "value"), "column_name", "value"
    )
