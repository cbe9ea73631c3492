"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import get_sample_folder

PROSE = (
    "The committee decided that the railway should be extended to the northern harbour before "
    "winter, although several members doubted the estimate. Engineers had walked the route twice "
    "and found marshes, a ruined mill and one farmer who refused to sell. By spring the first "
    "trains carried timber, salted fish and a few curious passengers down to the coast."
)


def make_df(**columns: Iterable) -> DataFrame:
    """Build a DataFrame from column values, coalesced to two partitions."""
    table = pa.table({name: pa.array(values) for name, values in columns.items()})
    return SparkSession.active().createDataFrame(table).coalesce(2)


def make_documents(texts: Iterable[str | None], **extra_columns: Iterable) -> DataFrame:
    """Build a DataFrame of documents with sequential ids starting at 0."""
    texts = pa.array(texts, pa.string())
    return make_df(
        **{
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": texts,
            **extra_columns,
        }
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    """Collect a DataFrame's rows, sorted by ``key``."""
    return sorted(df.collect(), key=lambda row: row[key])


def sample(name: str) -> DataFrame:
    """Read a shared sample table at the smallest scale factor."""
    return SparkSession.active().read.parquet(
        f"{get_sample_folder('sf0.001')}/{name}.parquet"
    )


def make_source(folder: Path, **tables: DataFrame) -> str:
    """Write the tables to a source folder as Parquet and return its path."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def random_words(rng: random.Random, count: int, different: int = 10**9) -> list[str]:
    """Sample words from a vocabulary of size ``different``. Repeats are rare unless it is small."""
    return [f"w{rng.randrange(different)}" for _ in range(count)]


def random_texts(parts: list[str], count: int, max_parts: int) -> list[str]:
    """Generate texts by randomly concatenating parts chosen to form edge cases when combined."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, max_parts))) for _ in range(count)
    ]
