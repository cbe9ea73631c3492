"""Python inside tasks, on Arrow data in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

CHUNK_SIZE = 2 << 20
BATCH_BYTES = 4 << 20
_BYTES_PER_VALUE = 16


def iter_chunks(
    columns: Sequence[pa.Array], size: int = CHUNK_SIZE
) -> Iterator[list[pa.Array]]:
    """Cut columns between rows, after about ``size`` bytes or list elements of the first one."""
    first = columns[0]
    measure = (
        pc.list_value_length if pa.types.is_nested(first.type) else pc.binary_length
    )
    filled = np.cumsum(measure(first).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(filled // size)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(first)]):
        yield [column[start:end] for column in columns]


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches of bounded size. Values that the schema lacks are left out."""
    held, n_bytes = [], 0
    for row in rows:
        held.append(row)
        n_bytes += sum(
            len(value) for value in row.values() if isinstance(value, (bytes, str))
        )
        n_bytes += _BYTES_PER_VALUE * len(row)
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, n_bytes = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def sum_counts_by(key: str, tallies: Sequence[pa.Table]) -> pa.Table:
    """Add up the column ``n`` of some tables for each value of their other column."""
    totals = (
        pa.concat_tables(tallies)
        .group_by(key, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({key: totals[key], "n": totals["n_sum"]})


def map_rows(
    rows: DataFrame, compute: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in their order, through a function that makes other rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def each_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in batch.to_pylist())
        return to_record_batches(compute(given), arrow_schema)

    return rows.mapInArrow(each_partition, schema)


def make_batch_udf(
    compute: Callable[..., pa.Array], returns: str, piece_size: int = CHUNK_SIZE
) -> Callable[..., Column]:
    """A column function from a function of Arrow arrays, whose work space the pieces bound."""

    def in_pieces(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(*piece) for piece in iter_chunks(columns, piece_size)]
        )

    return F.arrow_udf(in_pieces, returns)


def make_row_udf(compute: Callable[..., object], returns: str) -> Callable[..., Column]:
    """A column function from a function of plain values, which still travel in Arrow batches."""
    result_type = to_arrow_type(DataType.fromDDL(returns))

    def each_row(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(compute, *values)), result_type)

    return make_batch_udf(each_row, returns)


def with_struct_fields(
    rows: DataFrame, struct: Column, schema: str, **derived: Column
) -> DataFrame:
    """Add a struct's fields and columns derived from them. Its Python function runs only once.

    One that returned the column itself would run again for each Python function that took it.
    """
    fields = {name: struct[name] for name in StructType.fromDDL(schema).names}
    return rows.withColumns({**fields, **derived})
