"""Skew-aware joins that spread hot keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import Sql
from rollbook.operators.counting import count_by
from rollbook.operators.groups import BUSIEST_GROUPS, HOT_GROUP_ROWS
from rollbook.session import get_shuffle_partitions

# Bloom filter size in 64-bit words. Gives a 3% false positive rate at 16 million keys.
FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4


def splittable_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup that was just aggregated by the join keys, allowing AQE to handle skew.

    Adaptive query execution (AQE) broadcasts a small lookup and otherwise splits skewed partitions,
    but only if both sides were shuffled for the join. This lookup is already partitioned by the
    join keys, so a redundant key is added to force the shuffle.
    """
    key_hash = F.expr(f"hash({', '.join(keys)})")
    return (
        df.withColumn("key_hash", key_hash)
        .join(lookup.withColumn("key_hash", key_hash), [*keys, "key_hash"], how)
        .drop("key_hash")
    )


def join_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Sql],
    having: Sql,
    scatter_by: Sql,
) -> DataFrame:
    """Join group ``aggregates`` to each row, keeping only the groups that satisfy ``having``.

    Rows are salted by ``scatter_by``. The aggregation records each group's salts in a bitmask, and
    its result is replicated for only those salts. This spreads hot groups without a separate pass
    to detect them. Spark can further split any partitions that remain skewed.
    """
    salted = df.withColumn(
        "salt", F.expr(f"pmod(xxhash64({scatter_by}), 64)").cast("int")
    )
    aggregates_by_salt = (
        salted.groupBy(*keys)
        .agg(
            *(F.expr(agg_expr).alias(name) for name, agg_expr in aggregates.items()),
            F.expr("bit_or(shiftleft(1L, salt)) AS salts"),
        )
        .where(having)
        .selectExpr("*", "explode(sequence(0, 63)) AS salt")
        .where("getbit(salts, salt) = 1")
    )
    return salted.join(aggregates_by_salt, [*keys, "salt"]).drop("salt", "salts")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Join to a lookup, salting hot keys in proportion to their row count.

    Keys are counted in a separate pass. At most ``BUSIEST_GROUPS`` hot keys are broadcast, and only
    their lookup rows are replicated for each salt. Because of this replication, the lookup must not
    be the preserved side of an outer join.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hot_key_columns = [f"busy_{key}" for key in keys]
    n_salts = f"least(n DIV {hot_group_rows} + 1, {get_shuffle_partitions(df.sparkSession)}) AS n_salts"
    hot_keys = F.broadcast(
        count_by(df, *(f"{key} AS busy_{key}" for key in keys))
        .where(f"n > {hot_group_rows}")
        .orderBy(F.desc("n"), *hot_key_columns)
        .limit(BUSIEST_GROUPS)
        .selectExpr(*hot_key_columns, n_salts)
    )
    is_hot_key = F.expr(" AND ".join(f"{key} <=> busy_{key}" for key in keys))

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        joined = side.join(hot_keys, is_hot_key, "left")
        return joined.fillna({"n_salts": 1}).selectExpr(
            *side.columns, f"{salt_expr} AS salt"
        )

    salted = add_salt(df, f"pmod(hash({', '.join(df.columns)}), n_salts)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, n_salts - 1))")
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Broadcast the lookup if it fits the session's threshold; otherwise use ``salted_join``."""
    if _is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, hot_group_rows)


def sparse_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    hot_group_rows: int = HOT_GROUP_ROWS,
    gather: bool = False,
) -> DataFrame:
    """Join like ``lookup_join``, for a lookup that matches few rows, such as a batch of changes.

    Even if the lookup is too large to broadcast, only rows that pass ``bloom_prefilter`` are
    shuffled. A left or anti join rescans the remaining rows and appends them without a shuffle.

    Detecting hot keys takes another full scan. ``gather`` replaces that scan with an extra shuffle
    of the few candidate rows, which is reused by both hot key detection and the join.
    """
    if _is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    candidates = bloom_prefilter(df, lookup, keys)
    if gather:
        # Repartition by all columns to spread hot keys and let both consumers reuse one shuffle.
        candidates = candidates.repartition(*candidates.columns)
    joined = salted_join(candidates, lookup, keys, how, hot_group_rows)
    if how in ("inner", "semi"):
        return joined
    unmatched = df.join(*_build_bloom_filter(df, lookup, keys, FILTER_WORDS), "anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def bloom_prefilter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose keys are in ``lookup``, plus some false positives, without shuffling ``df``.

    Use this before an exact join. Each lookup key sets bits in one word of a Bloom filter. At most
    ``filter_words`` words are broadcast regardless of the number of keys; more keys only increase
    the false positive rate.
    """
    return df.join(*_build_bloom_filter(df, lookup, keys, filter_words), "semi")


def _build_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], filter_words: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's words and the join condition that tests a row for membership."""
    # Align key types, because equal numbers of different types have different hashes.
    lookup = lookup.select(
        *(lookup[k].try_cast(df.schema[k].dataType).alias(k) for k in keys)
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {filter_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, INT(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    words = lookup.groupBy(F.expr(f"{word_index} AS filter_word")).agg(
        F.expr(f"bit_or({bitmask}) AS filter_bits")
    )
    has_all_bits = f"filter_word = {word_index} AND (({bitmask}) & ~filter_bits) = 0"
    return F.broadcast(words), F.expr(has_all_bits)


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
