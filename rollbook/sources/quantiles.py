"""Build balanced range partition predicates from quantiles computed in the database.

Rows are ordered by a few numeric and date columns, nulls first. A boundary is a position in that
order, given as values for a prefix of the columns. The database counts the rows in each bucket
between boundaries, and any bucket containing a quantile is split between its min and max until it
is small enough. Gaps and outlier IDs therefore cost a pass or two, and rows that share a
placeholder ID are split on the next column. The queries use only standard aggregates, so they work
on any database and return just one row per bucket.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from decimal import Decimal
from itertools import accumulate, pairwise
from typing import NamedTuple

Value = int | Decimal | date | None
Boundary = tuple[Value, ...]

# Maximum fraction by which a partition may exceed the target size, unless its rows are equal in
# all columns.
TOLERANCE = 0.5

_BOUNDARIES_PER_PASS = 128
_MIN_BOUNDARIES_PER_QUANTILE = 4
_BRANCHES_PER_CASE = 8
# Enough for 64-bit IDs. Bounds the search if the table keeps changing, without losing any rows.
_MAX_PASSES = 64


class _Bucket(NamedTuple):
    """Row count and per-column (non-null count, min, max) between two adjacent boundaries."""

    start: Boundary
    n_rows: int
    extents: list[tuple[int, Value, Value]]

    def finer_cuts(self, n_steps: int) -> set[Boundary]:
        """Return evenly spaced boundaries on the first non-constant column, if there is one."""
        prefix: Boundary = ()
        for n_non_null, low, high in self.extents:
            if low != high or 0 < n_non_null < self.n_rows:
                split_points = (
                    low + (high - low) * i // n_steps for i in range(n_steps)
                )
                return {(*prefix, value) for value in (*split_points, high)}
            prefix = (*prefix, low)
        return set()


def build_partition_predicates(
    run_query: Callable[[str], Iterable[Sequence]],
    from_clause: str,
    columns: Sequence[str],
    n_partitions: int,
) -> list[str]:
    """Return at most ``n_partitions`` SQL predicates such that every row matches exactly one.

    ``from_clause`` is the SQL after FROM that selects the rows to balance, ``columns`` are quoted
    identifiers, and ``run_query`` executes a query. Rows outside that selection, including those
    inserted later, also fall into a partition.
    """
    boundaries: list[Boundary] = [()]
    steps_per_quantile = max(
        _BOUNDARIES_PER_PASS // n_partitions, _MIN_BOUNDARIES_PER_QUANTILE
    )
    for _ in range(_MAX_PASSES):
        if not (
            buckets := _fetch_bucket_stats(run_query, from_clause, columns, boundaries)
        ):
            return _build_range_predicates(columns, [])
        ranks = [0, *accumulate(bucket.n_rows for bucket in buckets)]
        target_size = ranks[-1] / n_partitions
        quantiles = [target_size * i for i in range(1, n_partitions)]
        quantiles_per_bucket = Counter(
            bisect_right(ranks, quantile) - 1 for quantile in quantiles
        )
        refined_boundaries = {
            boundary
            for i, n_quantiles in quantiles_per_bucket.items()
            if buckets[i].n_rows > TOLERANCE * target_size
            for boundary in buckets[i].finer_cuts(steps_per_quantile * n_quantiles)
        }
        if refined_boundaries.issubset(boundaries):
            break
        edges = (
            bucket.start for i in quantiles_per_bucket for bucket in buckets[i : i + 2]
        )
        boundaries = _sort_boundaries({(), *edges, *refined_boundaries})

    nearest_indices = {
        min(range(len(buckets)), key=lambda i: abs(ranks[i] - rank))
        for rank in quantiles
    }
    return _build_range_predicates(
        columns, [buckets[i].start for i in sorted(nearest_indices - {0})]
    )


def _fetch_bucket_stats(
    run_query: Callable[[str], Iterable[Sequence]],
    from_clause: str,
    columns: Sequence[str],
    boundaries: list[Boundary],
) -> list[_Bucket]:
    """Query the statistics of each non-empty bucket and return them in boundary order."""
    index_expr = _bucket_index_expr(columns, boundaries, range(len(boundaries)))
    aggregates = ", ".join(
        f"COUNT({column}) AS known_{i}, MIN({column}) AS low_{i}, MAX({column}) AS high_{i}"
        for i, column in enumerate(columns)
    )
    subquery = f"(SELECT {index_expr} AS slice_number, {', '.join(columns)} FROM {from_clause}) numbered"
    query = f"SELECT slice_number, COUNT(*) AS n, {aggregates} FROM {subquery} GROUP BY slice_number"
    return [
        _Bucket(
            boundaries[int(index)],
            int(n_rows),
            list(zip(*(stats[i::3] for i in range(3)), strict=True)),
        )
        for index, n_rows, *stats in sorted(run_query(query), key=lambda row: row[0])
    ]


def _bucket_index_expr(
    columns: Sequence[str], boundaries: list[Boundary], indices: range
) -> str:
    """Build a CASE tree for a row's bucket index, shallow enough for database nesting limits."""
    if len(indices) == 1:
        return str(indices[0])
    step = -(-len(indices) // _BRANCHES_PER_CASE)
    *groups, last_group = (
        indices[start : start + step] for start in range(0, len(indices), step)
    )
    branches = " ".join(
        f"WHEN {_build_less_than_predicate(columns, boundaries[group.stop])} THEN {_bucket_index_expr(columns, boundaries, group)}"
        for group in groups
    )
    return f"CASE {branches} ELSE {_bucket_index_expr(columns, boundaries, last_group)} END"


def _build_range_predicates(
    columns: Sequence[str], boundaries: list[Boundary]
) -> list[str]:
    predicates = [
        "(1 = 0)",
        *(_build_less_than_predicate(columns, boundary) for boundary in boundaries),
        "(1 = 1)",
    ]
    return [f"(NOT {lower} AND {upper})" for lower, upper in pairwise(predicates)]


def _build_less_than_predicate(columns: Sequence[str], boundary: Boundary) -> str:
    """Build a null-safe predicate (never UNKNOWN) for rows that sort before ``boundary``."""
    column, value = columns[0], boundary[0]
    if value is None:
        is_less, is_equal = "1 = 0", f"{column} IS NULL"
    else:
        literal = (
            f"{{d '{value}'}}"
            if isinstance(value, date)
            else format(Decimal(value), "f")
        )
        is_less = f"{column} IS NULL OR {column} < {literal}"
        is_equal = f"{column} = {literal}"
    if len(boundary) == 1:
        return f"({is_less})"
    return f"({is_less} OR ({is_equal} AND {_build_less_than_predicate(columns[1:], boundary[1:])}))"


def _sort_boundaries(boundaries: Iterable[Boundary]) -> list[Boundary]:
    return sorted(
        boundaries,
        key=lambda boundary: [(value is not None, value) for value in boundary],
    )
