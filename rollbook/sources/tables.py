"""Read input tables by name and validate them against their declared schemas."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.session import run_concurrently
from rollbook.sources.database import Database
from rollbook.sources.files import escape_glob_path
from rollbook.sources.footers import get_non_partition_fields, find_suspect_files
from rollbook.sources.schemas import (
    OPTIONAL_COLUMNS,
    SCHEMAS,
    SchemaMismatch,
    conform_to_schema,
)

_TYPE_MISMATCH_PATTERN = re.compile(r"PARQUET_COLUMN_DATA_TYPE_MISMATCH\] (.*)")


@dataclass(frozen=True)
class Catalog:
    """A source for tables of any format in one namespace of the session catalog."""

    namespace: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table or view."""
        return spark.table(f"{self.namespace}.{name}")


# A string source is a directory containing each table as a file or directory named NAME.parquet.
Source = str | Catalog | Database


def read_table(
    spark: SparkSession, source: Source, name: str, year: int | None = None
) -> DataFrame:
    """Read a table, failing fast with ``SchemaMismatch`` if its schema is incompatible.

    For a directory source, every file must be compatible. Jobs that will filter to a single year
    should pass ``year`` so that the partitions of a database read are balanced for it.
    """
    if isinstance(source, Database):
        df = source.read(spark, name, year)
    elif isinstance(source, Catalog):
        df = source.read(spark, name)
    else:
        df = _read_files(spark, f"{source}/{name}.parquet", name)
    return conform_to_schema(df, SCHEMAS[name], name, OPTIONAL_COLUMNS.get(name, ()))


def read_tables(
    spark: SparkSession, source: Source, *names: str, year: int | None = None
) -> list[DataFrame]:
    """Read several tables, listing their files and fetching their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, source, name, year) for name in names)
    )


def compute_fingerprint(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a table's files without reading any data.

    Changes cannot be detected without input files, so such a table gets a new value on every call.
    """
    if not (files := df.inputFiles()):
        return uuid.uuid4().hex
    files_df = df.sparkSession.read.format("binaryFile").load(list(map(unquote, files)))
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def _read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files, checking each for required columns as Spark infers from only one."""
    df = spark.read.parquet(path)
    # Keep the file list in the JVM, since fetching it would take one Py4J call per path.
    files = df._jdf.inputFiles()
    if len(files) <= 1:
        return df
    required_columns = set(SCHEMAS[name].names).difference(
        OPTIONAL_COLUMNS.get(name, ())
    )
    fields = get_non_partition_fields(
        (f for f in df.schema if f.name.lower() in required_columns), name, files[0]
    )
    try:
        suspect_files = find_suspect_files(spark.read, [path], fields)
    except (Py4JJavaError, PySparkException) as exc:
        if not (type_mismatch := _TYPE_MISMATCH_PATTERN.search(str(exc))):
            raise
        raise SchemaMismatch(
            f"the files of {name} differ in a type: {type_mismatch[1]}"
        ) from exc
    declared_schema = StructType(
        [SCHEMAS[name][field.name.lower()] for field in fields]
    )
    for file in suspect_files:
        conform_to_schema(
            spark.read.parquet(escape_glob_path(file)),
            declared_schema,
            f"{name} in {unquote(file)}",
        )
    return df
