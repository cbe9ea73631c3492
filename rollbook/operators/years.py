"""Filter and list school years."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from rollbook.functions.text import Sql

# One or more school years. ``None`` in an iterable selects rows with a null year.
Years = int | Iterable[int | None]

# Allows for every four-digit typo. More distinct values mean the column does not contain years.
MAX_YEARS = 20_000


def is_in_years(years: Years) -> Sql:
    """Build a year predicate that supports partition pruning and pushdown to a database."""
    selected = list(years) if isinstance(years, Iterable) else [years]
    in_list = ", ".join(str(int(year)) for year in selected if year is not None)
    predicate = f"school_year IN ({in_list})" if in_list else "false"
    return f"({predicate} OR school_year IS NULL)" if None in selected else predicate


def filter_years(df: DataFrame, years: Years) -> DataFrame:
    """Filter rows to the given school years."""
    return df.where(is_in_years(years))


def distinct_years(*tables: DataFrame) -> list[int | None]:
    """Return the distinct school years across the tables in ascending order, ``None`` last.

    Jobs use this list in filters and write one directory per year. If there are more than
    ``MAX_YEARS`` values, e.g. because ids were loaded into the column, this raises ``ValueError``
    without collecting them all.
    """
    years = reduce(DataFrame.union, (table.select("school_year") for table in tables))
    values = [
        year for (year,) in years.distinct().orderBy("school_year").take(MAX_YEARS + 1)
    ]
    if len(values) > MAX_YEARS:
        raise ValueError(
            f"school_year has over {MAX_YEARS} different values, such as {values[-1]}"
        )
    return sorted(values, key=lambda year: (year is None, year))


def years_with_successor(years: Sequence[int]) -> list[int]:
    """Return the years whose following year is also present.

    In any other year, every student would appear to leave simply because the data ends.
    """
    return sorted(set(years) & {year - 1 for year in years})
