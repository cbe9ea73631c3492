"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so that it is read as a literal path."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def parse_partition_value(name: str) -> int | None:
    """The whole number, or null, that a folder such as ``school_year=2014`` stands for."""
    value = name.rpartition("=")[2]
    return None if value == _NULL_PARTITION else int(value)


class Folder:
    """A directory identified by a path or URI. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._store = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._store.exists(self._as_path(self / name))

    def is_file(self) -> bool:
        """Return whether the path points to a single file."""
        return self._store.isFile(self._root)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._store.mkdirs(self._root)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob such as ``school_year=*/sheet=*``."""
        depth = pattern.count("/") + 1
        matches = self._store.globStatus(self._as_path(self / pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def any_file_in(self, name: str) -> str | None:
        """Return the relative path of any one data file in a subdirectory, or None."""
        files = self._store.listStatusIterator(self._as_path(self / name))
        while files.hasNext():
            file_name = files.next().getPath().getName()
            if not file_name.startswith(("_", ".")):
                return f"{name}/{file_name}"
        return None

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file."""
        if not self._store.rename(
            self._as_path(self / name), self._as_path(self / new_name)
        ):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._store.open(self._as_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. The file must not already exist."""
        temp_path = self._as_path(self / f".draft-{uuid.uuid4().hex}")
        target_path = self._as_path(self / name)
        stream = self._store.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._store.exists(target_path) or not self._store.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self / name} was written by another job")
