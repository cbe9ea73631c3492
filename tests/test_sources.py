"""Tests for schema validation, sinks and shared storage."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.sources import workspace
from rollbook.sources.loads import IncrementalTable
from rollbook.sources.schemas import SchemaMismatch, conform_to_schema
from rollbook.sources.sinks import append_new, publish
from rollbook.sources.versioned import VersionedTable
from tests.support import assert_rows, table

DECLARED_SCHEMA = "id BIGINT, year INT, code DECIMAL(5, 2), dob DATE"


def make_status_df(*rows):
    return table("enrolment", "school_year status", rows).select(
        "school_year", "status"
    )


def test_conform_widens_and_renames_without_changing_values(spark):
    source_df = spark.sql(
        "SELECT 8.1 AS Code, 7 AS ID, 2014BD AS year, NULL AS dob, 1 AS extra"
    )

    result_df = conform_to_schema(
        source_df, StructType.fromDDL(DECLARED_SCHEMA), "students"
    )
    assert (
        result_df.schema.simpleString()
        == "struct<id:bigint,year:int,code:decimal(5,2),dob:date>"
    )
    assert_rows(result_df, "*", [(7, 2014, Decimal("8.1"), None)])


def test_conform_preserves_higher_precision_class_code_and_dob(spark):
    df = spark.sql(
        "SELECT 1L AS id, 1 AS year, 8.199 AS code, TIMESTAMP_NTZ'2012-12-31 19:00' AS dob"
    )
    assert (
        conform_to_schema(df, StructType.fromDDL(DECLARED_SCHEMA), "students").dtypes
        == df.dtypes
    )


def test_conform_casts_timestamp_to_timestamp_ntz(spark):
    source_df = spark.sql("SELECT TIMESTAMP'2014-02-01 08:00:00Z' AS at")
    result_df = conform_to_schema(
        source_df, StructType.fromDDL("at TIMESTAMP_NTZ"), "students"
    )
    assert_rows(result_df, "at", [(datetime(2014, 2, 1, 8),)])


def test_conform_reports_all_schema_mismatches(spark):
    source_df = spark.sql("SELECT '1' AS id, 2014L AS year, 8.1F AS code")

    with pytest.raises(SchemaMismatch) as exc_info:
        conform_to_schema(source_df, StructType.fromDDL(DECLARED_SCHEMA), "students")
    assert str(exc_info.value) == (
        "students does not fit its schema: id is string, not bigint; year is bigint, not int; "
        "code is float, not decimal(5,2); dob is missing"
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_publish_overwrites_given_partitions_even_without_new_rows(
    tmp_path, file_format
):
    path = str(tmp_path)
    initial_df = make_status_df((2013, "a"), (2014, "b"), (2015, "c"), (None, "d"))
    publish(initial_df, path, file_format=file_format)

    result_df = publish(
        make_status_df((2014, "e")), path, years=[2014, 2015], file_format=file_format
    )
    assert_rows(result_df, "*", [(2013, "a"), (2014, "e"), (None, "d")])
    assert_rows(
        publish(make_status_df((2015, "f")), path, file_format=file_format),
        "*",
        [(2015, "f")],
    )


def test_publish_preserves_unrelated_files_in_output_folder(tmp_path):
    (tmp_path / "_notes.txt").write_text("keep me")
    publish(make_status_df((2014, "a")), str(tmp_path))
    assert (tmp_path / "_notes.txt").read_text() == "keep me"


def test_publish_refuses_to_overwrite_externally_written_table(spark, tmp_path):
    path = str(tmp_path / "table")
    make_status_df((2014, "theirs")).write.parquet(path, partitionBy="school_year")

    with pytest.raises(FileExistsError):
        publish(make_status_df((2014, "ours")), path)
    assert_rows(spark.read.parquet(path), "status", [("theirs",)])


@pytest.mark.parametrize(
    "write",
    [
        lambda df, path: publish(df, path),
        lambda df, path: append_new(df, path, ["id"], ["school_year"]),
        lambda df, path: IncrementalTable(df.sparkSession, path, df.schema).add(df),
        lambda df, path: VersionedTable(df.sparkSession, path, "school_year").replace(
            df
        ),
    ],
)
def test_task_starts_writing_partitions_before_consuming_all_input(
    spark, tmp_path, write
):
    def has_begun_writing():
        return any(tmp_path.rglob("part-*"))

    leading_df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "id", "true AS has_begun"
    )
    probe_df = spark.range(-1, 0, numPartitions=1).select(
        "id", F.udf(has_begun_writing, "boolean")()
    )
    df = (
        leading_df.union(probe_df)
        .coalesce(1)
        .selectExpr("*", "INT(2010 + id % 3) AS school_year")
    )

    write(df, path := str(tmp_path / "table"))
    assert spark.read.parquet(path).where("has_begun").count() == 50_001
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    assert not spark.catalog.listTables("global_temp", "rows_*")


def test_publish_keeps_all_rows_when_partitions_exceed_max_concurrent_writers(tmp_path):
    rows = [(year, status) for status in "ab" for year in (None, *range(1980, 2020))]
    assert_rows(publish(make_status_df(*rows).coalesce(1), str(tmp_path)), "*", rows)


def test_append_new_adds_only_missing_keys(tmp_path):
    path = str(tmp_path / "table")
    append_new(make_status_df((2014, "a")), path, ["status"], ["school_year"])

    result_df = append_new(
        make_status_df((2014, "a"), (2014, "b")), path, ["status"], ["school_year"]
    )
    assert_rows(result_df, "*", [(2014, "a"), (2014, "b")])


def test_append_new_ignores_uncommitted_task_files_from_interrupted_run(
    tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    write_parquet = DataFrameWriter.parquet

    def fail_before_job_commit(writer, folder, *args, **kwargs):
        write_parquet(
            writer, f"{folder}/_temporary/0/task_0_0000_m_000000", *args, **kwargs
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", fail_before_job_commit)
        append_new(make_status_df((2014, "a")), path, ["status"], ["school_year"])

    result_df = append_new(
        make_status_df((2014, "a")), path, ["status"], ["school_year"]
    )
    assert_rows(result_df, "*", [(2014, "a")])


def test_versioned_table_replaces_partitions_with_snapshot_isolation(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "school_year")
    versioned_table.create_if_missing(
        make_status_df((14, "a"), (2014, "b"), (None, "c"))
    )
    versioned_table.create_if_missing(make_status_df())
    snapshot_df = versioned_table.read()

    versioned_table.replace(make_status_df((14, "d")), [14, None])
    versioned_table.replace(make_status_df((2015, "e")), [2015], batch_id=3)

    reopened_table = VersionedTable(spark, str(tmp_path), "school_year")
    assert_rows(reopened_table.read(), "*", [(14, "d"), (2014, "b"), (2015, "e")])
    assert_rows(snapshot_df, "*", [(14, "a"), (2014, "b"), (None, "c")])
    assert reopened_table.has_batch(3) and not reopened_table.has_batch(4)


def test_superseded_folders_exclude_current_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    for status in "abc":
        versioned_table.replace(make_status_df((2014, status)))

    assert_rows(
        spark.read.parquet(*versioned_table.superseded_folders()), "status", zip("ab")
    )
    assert_rows(versioned_table.read(), "status", [("c",)])


def test_incremental_table_is_plain_parquet_and_skips_interrupted_load_id(
    spark, tmp_path
):
    loads = IncrementalTable(spark, str(tmp_path), make_status_df().schema)
    assert_rows(loads.read(), "*", [])
    assert loads.add(make_status_df((2014, "a"), (None, "b"))) == 1
    make_status_df((2013, "lost")).write.parquet(
        f"{tmp_path}/load=2/_temporary/0/task_0_0000_m_000000"
    )
    assert loads.add(make_status_df((2015, "c"))) == 3

    assert_rows(loads.read(after=1), "*", [(2015, "c")])
    assert_rows(loads.read(until=2), "*", [(2014, "a"), (None, "b")])
    assert set(loads.years()) == {2014, 2015, None} and loads.years(after=1) == [2015]
    assert_rows(
        spark.read.parquet(str(tmp_path)), "load status", [(1, "a"), (1, "b"), (3, "c")]
    )


def test_versioned_table_rejects_update_from_stale_version(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.replace(make_status_df((2014, "first")))

    with pytest.raises(FileExistsError):
        second_writer.replace(make_status_df((2014, "second")))
    assert_rows(VersionedTable(spark, str(tmp_path)).read(), "status", [("first",)])


def test_intermediate_results_are_staged_in_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.CHECKPOINT_SETTING)
    staged_df = workspace.stage(make_status_df((2014, "a")), "example")
    assert all(shared_folder in file for file in staged_df.inputFiles())
    assert shared_folder in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
