"""Count tables: distinct keys with their row count in a column ``n``.

Reports pre-aggregate rows and run all later steps on the counts. Spark partially aggregates each
input split before the shuffle, so a hot key costs only a few rows, and joining two count tables
multiplies their counts instead of their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import Sql


def count_by(df: DataFrame, *keys: Sql) -> DataFrame:
    """Count rows by key. A key is a column or ``expression AS name``; nulls form groups."""
    return df.groupBy(*map(F.expr, keys)).agg(F.expr("count(*) AS n"))


def roll_up(counts: DataFrame, *keys: Sql) -> DataFrame:
    """Sum a count table to a coarser grain."""
    return counts.groupBy(*map(F.expr, keys)).agg(F.expr("sum(n) AS n"))


def join_counts(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str = "inner",
    join: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Return the counts that an inner or left join of the underlying rows would produce.

    If the join key can still be skewed after aggregation, pass a skew-aware ``join``.
    """
    joined = join(left, right.withColumnRenamed("n", "matches"), on, how)
    return joined.withColumn("n", F.expr("n * coalesce(matches, 1)")).drop("matches")


def crosstab_by_sex(df: DataFrame, keys: Sequence[Sql], weight: Sql = "1") -> DataFrame:
    """Pivot counts into ``male`` and ``female``. Other codes add 0, but their groups are kept."""
    return df.groupBy(*map(F.expr, keys)).agg(
        F.expr(f"sum(IF(gender = 'M', {weight}, 0)) AS male"),
        F.expr(f"sum(IF(gender = 'F', {weight}, 0)) AS female"),
    )


def unpivot_sexes(crosstab: DataFrame) -> DataFrame:
    """Unpivot ``male`` and ``female`` into counts by ``gender``, dropping null and zero counts."""
    keys = [column for column in crosstab.columns if column not in ("male", "female")]
    by_code = crosstab.withColumnsRenamed({"male": "M", "female": "F"})
    return by_code.unpivot(keys, ["M", "F"], "gender", "n").where("n != 0")
