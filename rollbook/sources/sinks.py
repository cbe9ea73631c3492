"""Write and read published tables as plain partitioned directories that any tool can read."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rollbook.session import clone_session
from rollbook.sources.files import Folder

BY_YEAR = ("school_year",)
BY_YEAR_AND_SHEET = ("school_year", "sheet")

_MARKER_FILE = "_published.json"

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_YEAR_WRITERS = 32

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
}


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = BY_YEAR,
    years: Sequence[int] | None = None,
    file_format: str = "parquet",
    rebalance: bool = False,
) -> DataFrame:
    """Overwrite the published table with ``df`` and return the updated table.

    If ``years`` is given, only those years are overwritten; ``df`` must contain no other years and
    the table must be partitioned by year first. Raises ``FileExistsError`` if the directory holds
    data that this library did not publish.

    There is no shuffle by default, since repartitioning by year would send a whole year to one
    task. Use ``rebalance`` after a highly selective filter on a large table: it avoids small
    output files while still splitting large years.
    """
    folder = Folder(df.sparkSession, path)
    _mark_table_folder(folder, partition_by)
    partition_globs = [f"{column}=*" for column in partition_by]
    if years is not None:
        partition_globs[0] = f"school_year={{{','.join(map(str, years))}}}"
    previous_files = {
        name: folder.any_file_in(name)
        for name in folder.glob("/".join(partition_globs))
    }

    options = _FORMAT_OPTIONS[file_format]
    writer = build_partitioned_writer(
        df.hint("rebalance", *partition_by) if rebalance else df, partition_by
    )
    writer.options(**options, partitionOverwriteMode="dynamic").save(
        path, file_format, "overwrite"
    )
    # Dynamic partition overwrite only replaces partitions with new rows, so empty the stale ones.
    for partition, previous_file in previous_files.items():
        if previous_file is not None and folder.exists(previous_file):
            empty_df = df.drop(*partition_by).where("false")
            empty_df.write.options(**options).save(
                folder / partition, file_format, "overwrite"
            )
    return read_published(df.sparkSession, path, df.schema, file_format)


def append_new(
    df: DataFrame,
    path: str,
    key_columns: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append rows whose key is not yet in the table, and return the whole table.

    Keys must be unique and non-null. The append is idempotent: a rerun adds nothing, and a retry
    after a failure adds only the missing rows. Each run writes its own ``load`` partition, because
    a plain append would also commit files left behind by a killed run.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    new_df = df
    if folder.exists():
        new_df = df.join(
            read_published(spark, path, df.schema), list(key_columns), "left_anti"
        )
    load_partition = (
        f"load={datetime.now(timezone.utc):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
    )
    build_partitioned_writer(new_df, partition_by).parquet(folder / load_partition)
    return read_published(spark, path, df.schema)


def build_partitioned_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Build a partitioned writer, using concurrent output writers when partitioning by year.

    Spark would otherwise buffer and sort all rows in each task before writing. It still sorts the
    remaining rows once a task has ``_MAX_YEAR_WRITERS`` files open. The setting is applied in a
    cloned session so that it does not affect the caller's other writes.
    """
    spark = df.sparkSession
    # Dropping a view of a cached DataFrame would also uncache it.
    if tuple(partition_by) == BY_YEAR and not df.is_cached:
        max_writers = spark.conf.get(_MAX_WRITERS_SETTING, None) or _MAX_YEAR_WRITERS
        session = clone_session(spark, {_MAX_WRITERS_SETTING: max_writers})
        view_name = f"rows_{uuid.uuid4().hex}"
        df.createGlobalTempView(view_name)
        try:
            df = session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)
    return df.write.partitionBy(*partition_by)


def read_published(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a published table with the given schema, returning columns in schema order."""
    df = spark.read.load(path, file_format, schema, **_FORMAT_OPTIONS[file_format])
    return df.selectExpr(*(f"`{name}`" for name in schema.names))


def _mark_table_folder(folder: Folder, partition_by: Sequence[str]) -> None:
    """Write a new table's marker file, so that a wrong path cannot overwrite unrelated data."""
    if folder.exists(_MARKER_FILE):
        return
    if folder.glob("[!_.]*"):
        raise FileExistsError(
            f"{folder.path} holds data that this library did not publish"
        )
    folder.write_json(_MARKER_FILE, {"partition_by": list(partition_by)})
