"""Skew-aware group operations, for which a plain window would run a hot group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import Sql
from rollbook.operators.counting import count_by
from rollbook.session import get_shuffle_partitions
from rollbook.sources.workspace import stage

HOT_GROUP_ROWS = 20_000
BUSIEST_GROUPS = 10_000


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row of each group, with the group size in ``n_rows``.

    Rows are compared on ``order_by`` and then on the remaining columns, nulls lowest, so the result
    is independent of input order. Each split shuffles only its local maximum per group.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    max_rows = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(sort_columns)})) AS best"),
        F.expr("count(*) AS n_rows"),
    )
    columns = [name if name in keys else f"best.{name}" for name in df.columns]
    return max_rows.selectExpr(*columns, "n_rows")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Sql],
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add named group aggregates to each row, e.g. ``{"first": "min(school_year)"}``.

    Aggregates for the largest groups are precomputed and broadcast, so their rows can be salted
    across all tasks. Other groups use a regular window. Both paths are exact. The broadcast has at
    most ``BUSIEST_GROUPS`` rows, and a group beyond that limit holds less than
    ``1 / BUSIEST_GROUPS`` of the input. Salting only spreads distinct rows with non-null keys.
    """
    row_hash = f"hash({', '.join(df.columns)})"
    hot_groups = (
        df.groupBy(*keys)
        .agg(
            F.expr("count(*) AS hot_rows"),
            # Referencing every column lets both paths reuse the upstream shuffle.
            F.expr(f"min({row_hash}) AS tie_break"),
            *(
                F.expr(f"{agg_expr} AS hot_total_{name}")
                for name, agg_expr in aggregates.items()
            ),
        )
        .where(f"hot_rows > {hot_group_rows}")
        .orderBy(F.desc("hot_rows"), "tie_break")
        .limit(BUSIEST_GROUPS)
    )
    salt = f"IF(hot_rows IS NULL, 0, {row_hash})"
    window = f"PARTITION BY {', '.join(keys)}, {salt}"
    return df.join(F.broadcast(hot_groups), list(keys), "left").selectExpr(
        *df.columns,
        *(
            f"IF(hot_rows IS NULL, {agg_expr} OVER ({window}), hot_total_{name}) AS {name}"
            for name, agg_expr in aggregates.items()
        ),
    )


def with_successor(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the ``order_by`` columns of the group's next row as ``successor``; null for the last row.

    Keys must not be null, and the ordering must have no ties. Rows are evenly range-partitioned, so
    each window covers only part of a hot group. The last row of a partition gets its successor from
    a broadcast of boundary rows, which has at most one row per partition.
    """
    sort_key = f"struct({', '.join(order_by)})"
    partition_by = f"PARTITION BY {', '.join(keys)}"
    ranges = df.repartitionByRange(*keys, *order_by).withColumn(
        "stretch", F.spark_partition_id()
    )
    staged = stage(ranges, "stretches")
    boundaries = (
        staged.groupBy("stretch").agg(
            F.expr(
                f"min(struct({', '.join(keys)}, {sort_key} AS next_head)) AS first_row"
            )
        )
        # A group that crosses a boundary starts the next partition, so its first row is enough.
        .selectExpr("first_row.*", "lag(stretch) OVER (ORDER BY stretch) AS stretch")
    )
    local_lead = f"lead({sort_key}) OVER ({partition_by}, stretch ORDER BY {', '.join(order_by)})"
    return staged.join(F.broadcast(boundaries), [*keys, "stretch"], "left").selectExpr(
        *df.columns, f"coalesce({local_lead}, next_head) AS successor"
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], member: str, quota: Sql, seed: int
) -> DataFrame:
    """Sample ``quota`` distinct members from each group, numbered from 1 in ``draw``.

    ``quota`` is an expression over ``group_size``; both are returned as columns. Members with the
    lowest seeded hashes are selected, so the sample is uniform and unaffected by input order or
    task retries. Each group is bucketed by hash range. Bucket sizes determine which buckets contain
    sampled members and their rank offsets. Only those buckets are sorted, each independently.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    hashed = (
        df.select(*keys, member)
        .distinct()
        .withColumn("ticket", F.xxhash64(F.lit(seed).cast("long"), *keys, member))
        .withColumn("ticket_range", F.shiftright("ticket", 64 - bucket_bits))
    )
    window = Window.partitionBy(*keys)
    selected_buckets = (
        count_by(hashed, *keys, "ticket_range")
        .withColumns(
            {
                "group_size": F.sum("n").over(window),
                "drawn_before": F.sum("n").over(window.orderBy("ticket_range"))
                - F.col("n"),
            }
        )
        .withColumn("quota", F.expr(quota))
        .where("drawn_before < quota")
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys, "ticket_range").orderBy("ticket", member)
    )
    return (
        hashed.join(selected_buckets, [*keys, "ticket_range"])
        .select(
            *keys,
            member,
            (F.col("drawn_before") + rank).alias("draw"),
            "group_size",
            "quota",
        )
        .where("draw <= quota")
    )
