"""Pass input columns through an operator in a single struct to avoid column name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources.workspace import stage

# Text rows are large, so a key with this many rows is already worth salting.
HOT_KEY_ROWS = 500


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack all columns into a single struct column named ``row``."""
    return docs.select(F.struct("*").alias("row"))


def packed_text(col_name: str, alias: str = "text") -> Column:
    """Return a field of the ``row`` struct, cast to string."""
    return F.col("row")[col_name].cast("string").alias(alias)


def stage_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Stage rows with a unique ``row_id`` so results can be joined back without key skew.

    Duplicate texts and duplicate rows get distinct IDs, which are stable once materialised.
    """
    return stage(df.withColumn("row_id", F.monotonically_increasing_id()), name)


def unpack_rows(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct and append the other columns, replacing same-named fields."""
    added_cols = [name for name in df.columns if name != "row"]
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *added_cols
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup is known to be small; otherwise salt the hot keys."""
    return lookup_join(df, lookup, join_keys, how, HOT_KEY_ROWS)
