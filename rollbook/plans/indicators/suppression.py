"""Cell suppression for public school tables, so that small counts cannot be derived from totals.

A table and its totals are modelled as a bipartite graph: the rows and the three columns are nodes,
and each suppressed cell is an edge between its row and column. A suppressed count can be recovered
unless its cell lies on a cycle, where an amount can be alternately added and subtracted without
changing any published value.
"""

from __future__ import annotations

import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import all_not_null

MIN_PUBLISHED_COUNT = 5
COLUMNS = ("M", "F", "ALL")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def suppress_small_counts(
    enrolment: DataFrame, threshold: int = MIN_PUBLISHED_COUNT
) -> DataFrame:
    """Return counts ``n`` and ``published`` values by school, year, class and sex, with totals.

    ``mark`` is ``small`` for counts below ``threshold`` (primary suppression), ``cover`` for counts
    suppressed to protect a small one (secondary suppression), and ``shown`` otherwise. No secondary
    suppression is redundant. A null class or the sex ``ALL`` denotes a total. Records are
    pre-aggregated, so each table has one row per class.
    """

    def suppress_batch(tables: pa.Array) -> pa.Array:
        suppressed = [
            select_cells_to_suppress(rows, threshold) for rows in tables.to_pylist()
        ]
        return pa.array(suppressed, pa.list_(pa.list_(pa.int32())))

    counts_by_sex = "array(count_if(gender = 'M'), count_if(gender != 'M'), count(*))"
    column_totals = ", ".join(
        f"sum(counts[{column}])" for column in range(len(COLUMNS))
    )
    table_rows = f"""array_append(
        sort_array(collect_list(struct(class_code, counts))),
        struct(NULL AS class_code, array({column_totals}) AS counts))"""
    is_suppressed = "array_contains(hidden, position)"
    return (
        enrolment.where(
            all_not_null("school_id", "school_year", "class_code", "gender")
        )
        .groupBy("school_id", "school_year", "class_code")
        .agg(F.expr(f"{counts_by_sex} AS counts"))
        .groupBy("school_id", "school_year")
        .agg(F.expr(f"{table_rows} AS line"))
        .withColumn(
            "hidden", F.arrow_udf(suppress_batch, "ARRAY<ARRAY<INT>>")("line.counts")
        )
        .selectExpr("school_id", "school_year", "inline(arrays_zip(line, hidden))")
        .selectExpr("*", "posexplode(line.counts) AS (position, n)")
        .where("n > 0")
        .selectExpr(
            *("school_id", "school_year", "line.class_code"),
            f"array{COLUMNS}[position] AS sex",
            "n",
            f"IF(n < {threshold}, 'small', IF({is_suppressed}, 'cover', 'shown')) AS mark",
            f"IF({is_suppressed}, NULL, n) AS published",
        )
    )


def select_cells_to_suppress(rows: list[list[int]], threshold: int) -> list[list[int]]:
    """Return the column indices to suppress in each row of a table.

    Starts with all nonzero cells suppressed, which puts each on a cycle through its totals. Cells
    are then greedily unsuppressed, largest first, unless that would disclose a small count.
    Unsuppressing never restores a cycle, so a secondary suppression that is required when checked
    is still required at the end.
    """
    nonzero = [frozenset(column for column, n in enumerate(row) if n) for row in rows]
    small = [
        frozenset(column for column, n in enumerate(row) if 0 < n < threshold)
        for row in rows
    ]
    if not any(small):
        return [[] for _ in rows]
    suppressed = list(nonzero)
    pattern_counts = Counter(zip(suppressed, small, strict=True))
    candidates = [
        (-row[column], row_index, column)
        for row_index, row in enumerate(rows)
        for column in nonzero[row_index] - small[row_index]
    ]
    for _, row_index, column in sorted(candidates):
        remaining = suppressed[row_index] - {column}
        trial_counts = pattern_counts.copy()
        trial_counts[suppressed[row_index], small[row_index]] -= 1
        trial_counts[remaining, small[row_index]] += 1
        if _small_cells_are_on_cycles(trial_counts := +trial_counts):
            pattern_counts, suppressed[row_index] = trial_counts, remaining
    return list(map(sorted, suppressed))


def _small_cells_are_on_cycles(
    pattern_counts: Counter[tuple[frozenset[int], frozenset[int]]],
) -> bool:
    """Return whether every small cell lies on a cycle of suppressed cells.

    Rows are grouped by their (suppressed columns, small columns) pattern, as a table has few
    distinct patterns. A cell is on a cycle if other rows connect its column to another suppressed
    column in its own row.
    """
    for pattern in pattern_counts:
        suppressed, small = pattern
        # Two rows that share two or more suppressed columns form a cycle.
        if not small or (pattern_counts[pattern] > 1 and len(suppressed) > 1):
            continue
        other_rows = {
            other[0]
            for other in pattern_counts
            if other != pattern and len(other[0]) > 1
        }
        for column in small:
            reachable = {column}
            for _ in range(len(COLUMNS) - 1):
                reachable = reachable.union(
                    *(other for other in other_rows if other & reachable)
                )
            if len(reachable & suppressed) < 2:
                return False
    return True
