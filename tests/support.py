"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.sources.files import Folder
from rollbook.sources.schemas import SCHEMAS

_PARSERS_BY_TYPE = {
    pa.decimal128(5, 2): lambda value: Decimal(str(value)),
    pa.date32(): lambda value: date.fromisoformat(str(value)),
    pa.timestamp("us"): lambda value: datetime.fromisoformat(str(value)),
}


def get_sample_folder(size: str) -> str:
    """Return the path to the shared sample tables of the given size."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {size}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{size}"


def make_arrow_table(
    name: str, columns: str, rows: Iterable[tuple], **constants: object
) -> pa.Table:
    """Build an Arrow input table, filling unlisted columns with ``constants`` or nulls."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        {**constants, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]
    for record in records:
        for column, value in record.items():
            parser = _PARSERS_BY_TYPE.get(schema.field(column).type)
            record[column] = value if value is None or parser is None else parser(value)
    return pa.Table.from_pylist(records, schema)


def table(
    name: str, columns: str, rows: Iterable[tuple], **constants: object
) -> DataFrame:
    """Build an input DataFrame from the same arguments as ``make_arrow_table``."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(name, columns, rows, **constants), SCHEMAS[name]
    )


def append_source_file(folder: Path | str, name: str, arrow_table: pa.Table) -> None:
    """Append a Parquet file to a table in a source folder."""
    table_folder = Path(folder) / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table,
        table_folder / f"delivery-{len(list(table_folder.iterdir()))}.parquet",
    )


def write_source(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write a source folder and return its path. Tables not provided are written empty."""
    for name in SCHEMAS:
        append_source_file(
            folder,
            name,
            tables[name] if name in tables else make_arrow_table(name, "", []),
        )
    return str(folder)


def list_data_files(folder: Path) -> set[Path]:
    """Return the data files under a folder. Their names change whenever Spark rewrites them."""
    return set(folder.rglob("part-*"))


def collect_rows(df: DataFrame, columns: str = "*") -> Counter:
    """Collect the selected columns as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns.split()).collect())


def assert_rows(df: DataFrame, columns: str, expected: Iterable[tuple]) -> None:
    """Assert that the selected columns contain exactly the expected rows, in any order."""
    assert collect_rows(df, columns) == Counter(expected)


@contextmanager
def override_settings(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    with override_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}
    ):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run the query and return the number of rows written by each shuffle."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return counts


def find_table_scans(plan: str, table_name: str) -> list[str]:
    """Return the plan's FileScan lines for the given table."""
    return re.findall(rf"FileScan .*/{table_name}\.parquet.*", plan)


@contextmanager
def crash_before_commit(table_name: str) -> Iterator[None]:
    """Inject and expect a failure between writing a table's data and committing its version."""
    original_write_json = Folder.write_json

    def fail_on_commit(folder: Folder, name: str, content: object) -> None:
        if folder.path.endswith(f"/{table_name}/_versions"):
            raise InterruptedError("stopped on purpose")
        original_write_json(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Folder, "write_json", fail_on_commit)
        yield


def run_sql(sql: str, source: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> None:
    """Assert that columns, types and rows match the DuckDB query, with rtol=1e-9 for doubles."""
    actual, expected = df.toArrow(), run_sql(sql, source)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_keys = [
        (name, "ascending")
        for name, dtype in _get_column_types(actual)
        if dtype != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in _get_column_types(actual):
        if dtype == pa.float64():
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: found {actual_row}, expected {expected_row}"
            )


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in arrow_table.schema]
