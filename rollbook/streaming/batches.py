"""Helpers for writing streaming micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.session import clone_session
from rollbook.sources.feeds import Feed
from rollbook.sources.versioned import VersionedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Clone the session with the off-heap RocksDB state store and changelog checkpointing.

    Settings already configured by the caller take precedence.
    """
    defaults = {
        key: value
        for key, value in _ROCKSDB_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    return clone_session(spark, defaults)


def build_foreach_batch_writer(
    feed: Feed,
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer. The caller sets the trigger and starts the query.

    Existing feed files are validated immediately and new ones before their batch is computed, so
    an invalid file never reaches the state store or a table. For stateful streams,
    ``process_batch`` must fully consume every batch exactly once, including replayed batches.
    """

    def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        feed.check()
        process_batch(batch_df, batch_id)

    feed.check()
    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.foreachBatch(validate_and_process)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_counts_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of current counts in a stream's output directory."""
    return VersionedTable(spark, f"{folder}/counts")


def build_counts_writer(
    feed: Feed, counts_df: DataFrame, folder: str
) -> DataStreamWriter:
    """Build a writer that overwrites a low-cardinality aggregate in full after each batch."""

    def write_counts(batch_df: DataFrame, batch_id: int) -> None:
        get_counts_table(feed.spark, folder).replace(batch_df, batch_id=batch_id)

    return build_foreach_batch_writer(feed, counts_df, folder, write_counts).outputMode(
        "complete"
    )


def add_to_counts(
    table: VersionedTable,
    deltas_df: DataFrame,
    key_columns: Sequence[str],
    batch_id: int,
    partitions: Sequence[int] | None = None,
) -> None:
    """Idempotently add a batch's deltas to the stored counts, dropping rows with all-zero counts.

    If the deltas are limited to the given ``partitions``, only those partitions are rewritten.
    """
    if table.has_batch(batch_id):
        return
    if table.exists():
        deltas_df = deltas_df.unionByName(table.read(partitions))
    count_columns = [name for name in deltas_df.columns if name not in key_columns]
    totals_df = deltas_df.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    has_nonzero_count = " OR ".join(f"{name} != 0" for name in count_columns)
    table.replace(totals_df.where(has_nonzero_count), partitions, batch_id)
