"""Read corpus tables.

A source is a directory containing ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality) and
``conversations`` (conv_id, turn, role, text), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")
