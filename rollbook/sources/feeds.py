"""File stream sources that validate every incoming file against the table's schema.

A stream applies its declared schema regardless of what the files contain, so the Parquet footers
of newly arrived files are validated before each micro-batch (see ``footers``).
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from rollbook.sources.files import Folder, escape_glob_path
from rollbook.sources.footers import get_non_partition_fields, find_suspect_files
from rollbook.sources.schemas import (
    OPTIONAL_COLUMNS,
    SCHEMAS,
    SchemaMismatch,
    check_stored_types,
)


class Feed:
    """A file stream over table ``name``, limited to ``files_per_batch`` files per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self._name = name
        self._schema = SCHEMAS[name]
        self._files_per_batch = files_per_batch
        self._optional = set(OPTIONAL_COLUMNS.get(name, ()))
        self._checked: set[str] = set()
        self._path = self._base_path = f"{folder}/{name}.parquet"
        if Folder(spark, self._path).is_file():
            # A file stream requires a directory or a glob, so pass a single file as a glob.
            self._path = f"{folder}/{{{name}.parquet}}"
            self._base_path = folder

    def rows(self, needs: Sequence[str] = ()) -> DataFrame:
        """Return the streaming DataFrame, treating optional columns in ``needs`` as required."""
        if not self._optional.isdisjoint(needs):
            self._optional.difference_update(needs)
            self._checked.clear()
        reader = self.spark.readStream.schema(self._schema)
        if self._files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        # Census files arrive late, and by default Spark ignores files a week older than the newest.
        return reader.option("maxFileAge", "36500d").parquet(self._path)

    def check(self) -> None:
        """Validate files added since the last call, raising ``SchemaMismatch`` on an invalid one.

        A file is invalid if it is not Parquet, has an incompatible column type, or has rows but
        lacks a required column. Replace the file named in the error, then restart the stream.
        """
        input_files = (
            self._reader().schema(self._schema).parquet(self._path).inputFiles()
        )
        if new_files := sorted(set(input_files) - self._checked):
            self._check_together(new_files)
            if len(new_files) > 1:
                for suspect_file in self._may_lack_a_column(new_files):
                    self._check_together([suspect_file])
            self._checked.update(new_files)

    def _check_together(self, files: Sequence[str]) -> None:
        """Validate the files' merged schema, bisecting on failure to find the invalid file."""
        source_label = f"{self._name} in {unquote(files[0])}"
        try:
            merged_df = (
                self._reader()
                .option("mergeSchema", True)
                .parquet(*map(escape_glob_path, files))
            )
            check_stored_types(
                merged_df.schema, self._schema, source_label, self._optional
            )
            return
        except SchemaMismatch:
            if len(files) == 1:
                raise
        except (Py4JJavaError, PySparkException) as exc:
            if len(files) == 1:
                raise SchemaMismatch(f"{source_label} has no readable schema") from exc
        self._check_together(files[: len(files) // 2])
        self._check_together(files[len(files) // 2 :])

    def _may_lack_a_column(self, files: Sequence[str]) -> list[str]:
        required_fields = (
            field for field in self._schema if field.name not in self._optional
        )
        fields = get_non_partition_fields(required_fields, self._name, files[0])
        return find_suspect_files(self._reader(), map(escape_glob_path, files), fields)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("basePath", self._base_path)
