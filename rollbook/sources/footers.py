"""Detect Parquet files with missing columns, using a distributed scan of mostly just footers.

Spark reads all files of a table with one schema and fills missing columns with nulls, so a file
without ``school_type`` would have all its students classified as private. To detect this, missing
columns default to a sentinel value and the scan filters on it. Footer statistics rule out the
sentinel in files that have every column, so their rows are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One sentinel per type, greater than any value expected in real data.
_SENTINEL_LITERALS = {
    "byte": "125Y",
    "short": "32765S",
    "integer": "2147483601",
    "long": "9223372036854775801L",
    "string": "'\U0010fffd'",
    "date": "DATE'9999-12-29'",
    "timestamp": "TIMESTAMP'9999-12-29 00:00:00'",
    "timestamp_ntz": "TIMESTAMP_NTZ'9999-12-29 00:00:00'",
}


def get_non_partition_fields(
    fields: Iterable[StructField], table_name: str, sample_file: str
) -> list[StructField]:
    """The fields of the table ``name`` that no folder such as ``school_year=2014`` stands for."""
    folders = (
        sample_file.rpartition(f"/{table_name}.parquet/")[2].lower().split("/")[:-1]
    )
    partition_columns = {
        folder.partition("=")[0] for folder in folders if "=" in folder
    }
    return [field for field in fields if field.name.lower() not in partition_columns]


def find_suspect_files(
    reader: DataFrameReader, paths: Iterable[str], fields: Sequence[StructField]
) -> list[str]:
    """Return the non-empty files that lack one of ``fields`` or contain a sentinel value."""
    schema, predicate_groups = StructType(), {}
    for field in fields:
        sentinel = _get_sentinel_literal(field.dataType)
        schema.add(field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
        # TIMESTAMP_NTZ filters are not pushed down. Run them separately to scan only those columns.
        is_timestamp_ntz = field.dataType == TimestampNTZType()
        predicate_groups.setdefault(is_timestamp_ntz, []).append(
            f"{field.name} <=> {sentinel}"
        )
    if not predicate_groups:
        return []
    df = reader.schema(schema).parquet(*paths)
    match_dfs = (
        df.where(" OR ".join(group)).select("_metadata.file_path")
        for group in predicate_groups.values()
    )
    return sorted(
        file for (file,) in reduce(DataFrame.union, match_dfs).distinct().collect()
    )


def _get_sentinel_literal(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return f"{10**data_type.precision - 3}E-{data_type.scale}BD"
    return _SENTINEL_LITERALS.get(data_type.typeName(), "NULL")
