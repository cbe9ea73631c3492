"""Versioned tables with atomic, crash-safe updates.

Overwriting a directory with a merge of its own contents can lose data if the job fails midway.
Each update is therefore written to a new directory and committed by a small numbered marker file
that references it. Each partition is always one directory of plain Parquet. Concurrent writers are
not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.sources.files import Folder, parse_partition_value
from rollbook.sources.sinks import build_partitioned_writer


class VersionedTable:
    """A versioned Parquet table at ``path``, optionally partitioned by one integer column."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self._spark = spark
        self._data = Folder(spark, path)
        self._markers = Folder(spark, self._data / "_versions")
        self._partition_by = partition_by
        marker_files = self._markers.glob("[0-9]*.json")
        self._marker: dict[str, Any] = (
            self._markers.read_json(marker_files[-1]) if marker_files else {}
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._marker)

    @property
    def batch_id(self) -> int | None:
        """The last micro-batch ID, or upstream load ID, recorded by an update."""
        return self._marker.get("batch_id")

    @property
    def origin(self) -> str | None:
        """The most recently recorded identifier of the table's source data."""
        return self._marker.get("origin")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is already committed and must be skipped on replay."""
        return self.batch_id is not None and batch_id <= self.batch_id

    def read(self, partitions: Iterable[int | None] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later updates."""
        if not self.exists():
            raise FileNotFoundError(f"{self._data.path} holds no completed version")
        schema = StructType.fromJson(self._marker["schema"])
        reader = self._spark.read.schema(schema).option("basePath", self._data.path)
        folders = (self._data / name for name in self._folders_in(partitions))
        return reader.parquet(*folders).selectExpr(*schema.names)

    def create_if_missing(self, df: DataFrame) -> None:
        """Write ``df`` as the first version if none has been committed."""
        if not self.exists():
            self.replace(df)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[int | None] | None = None,
        batch_id: int | None = None,
        origin: str | None = None,
    ) -> None:
        """Atomically replace the given partitions, or the whole table, with ``df``."""
        version = self._marker.get("number", 0) + 1
        update_folder = f"update={version:08d}_{uuid.uuid4().hex[:8]}"
        partition_by = [self._partition_by] if self._partition_by else []
        build_partitioned_writer(df, partition_by).parquet(self._data / update_folder)
        retained_folders = set(self._folders_in(None)).difference(
            self._folders_in(partitions)
        )
        marker = {
            "number": version,
            "batch_id": self.batch_id if batch_id is None else batch_id,
            "origin": origin or self.origin,
            "schema": df.schema.jsonValue(),
            "folders": sorted(retained_folders.union(self._folders_of(update_folder))),
        }
        self._markers.write_json(f"{version:08d}.json", marker)
        self._marker = marker

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by this version, which a retention policy may expire."""
        active_folders = set(self._folders_in(None))
        return [
            self._data / name
            for name in self._folders_of("update=*")
            if name not in active_folders
        ]

    def _folders_in(self, partitions: Iterable[int | None] | None) -> list[str]:
        folders = self._marker.get("folders", [])
        if partitions is None:
            return folders
        partition_values = set(partitions)
        return [
            name for name in folders if parse_partition_value(name) in partition_values
        ]

    def _folders_of(self, update_glob: str) -> list[str]:
        return self._data.glob(
            f"{update_glob}/{self._partition_by}=*"
            if self._partition_by
            else update_glob
        )
