"""Shared storage for checkpoints, staged tables and outputs without an explicit target path."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs in a single process falls back on a temporary folder. On a cluster
    that folder would be lost with its machine, so the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rollbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, target: str | None, name: str) -> str:
    """Return ``target`` if given, otherwise a unique path in shared storage."""
    if target is not None:
        return str(target).rstrip("/")
    return f"{get_shared_folder(spark)}/rollbook/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a small DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame, name: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Materialize a large DataFrame as Parquet in shared storage and read it back.

    Unlike a checkpoint, the staged table supports pruning and gives the planner size statistics.
    Pass ``read_session`` to read it in another session, since a stateful stream's session has
    adaptive query execution disabled.
    """
    path = resolve_output_folder(df.sparkSession, None, name)
    df.write.parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)
