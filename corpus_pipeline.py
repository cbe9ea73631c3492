"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

``sf_dir`` is a directory containing ``documents.parquet`` and ``benchmark.parquet``. Tokenizer
files are loaded from ``TOKENIZER_DIR``. Every stage processes texts without truncation, returns an
empty result for empty input, and passes through extra columns and nulls in other columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.bpe import with_token_ids
from rollbook.llm.credentials import redact_secrets
from rollbook.llm.decontamination import remove_contaminated
from rollbook.llm.fertility import filter_by_quality
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.tables import read_corpus_table
from rollbook.llm.vocabularies import BYTE_LEVEL_RANKS, tokenizer_file
from rollbook.session import build_session
from rollbook.sources.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or tokenise atypically for their language.

    If the language is null, the text's script is used instead. Duplicate rows are all kept or all
    dropped.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Among rows with the same id, the one whose text sorts
    first is kept. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``, keeping every document.

    A null text stays null and has a null length.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with ``token_ids`` and ``n_tokens`` columns.

    Null and empty texts have no tokens. Existing columns with those names are overwritten.
    """
    return with_token_ids(docs, tokenizer_file(BYTE_LEVEL_RANKS)).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materialising each output to shared storage for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder that holds the documents and the benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
