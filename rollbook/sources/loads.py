"""Append-only Parquet tables, partitioned by ``load`` and then by ``school_year``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.sources.files import Folder, parse_partition_value
from rollbook.sources.sinks import BY_YEAR, build_partitioned_writer


class IncrementalTable:
    """An append-only table of loads numbered from 1, readable by any tool as one Parquet dataset.

    Load IDs are never reused. Any partial load left visible by an interrupted run is therefore
    preserved, and the next run can determine what is still missing from the stored rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def last(self) -> int:
        """Return the latest load ID, or 0 if there are no loads."""
        return max(map(parse_partition_value, self._folder.glob("load=*")), default=0)

    def add(self, df: DataFrame) -> int:
        """Append ``df`` as a new load and return its ID."""
        load_id = self.last() + 1
        build_partitioned_writer(df, BY_YEAR).parquet(self._folder / f"load={load_id}")
        return load_id

    def read(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Read the loads with IDs from ``after`` (exclusive) to ``until`` (inclusive)."""
        load_ids = range(after + 1, (self.last() if until is None else until) + 1)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        if not load_ids:
            return self._spark.createDataFrame([], self._schema).where("false")
        df = reader.parquet(*(self._folder / f"load={load_id}" for load_id in load_ids))
        return df.select(*self._schema.names)

    def years(self, after: int = 0) -> list[int | None]:
        """List the school years in loads with IDs above ``after``, without reading any data."""
        load_ids = range(after + 1, self.last() + 1)
        folders = (
            name
            for n in load_ids
            for name in self._folder.glob(f"load={n}/school_year=*")
        )
        return list(dict.fromkeys(map(parse_partition_value, folders)))
