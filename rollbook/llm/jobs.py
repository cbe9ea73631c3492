"""Jobs that apply the operators to full tables and return compact results for comparison."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import make_batch_udf, with_struct_fields
from rollbook.llm.bpe import Codec
from rollbook.llm.classifier import fit_classifier, with_scores
from rollbook.llm.collocations import mine_collocations
from rollbook.llm.conversations import build_repair_report
from rollbook.llm.credentials import STRONG_KINDS, with_secrets
from rollbook.llm.decontamination import with_benchmark_matches
from rollbook.llm.extraction import with_main_text
from rollbook.llm.features import FeatureConfig
from rollbook.llm.fertility import with_quality
from rollbook.llm.identifiers import IDENTIFIER_KINDS
from rollbook.llm.near_duplicates import cluster_near_duplicates
from rollbook.llm.sanitisation import with_sanitised_text
from rollbook.llm.tables import read_corpus_table
from rollbook.llm.url_filters import ALLOW, BLOCK, with_url_verdicts
from rollbook.llm.vocabularies import BYTE_LEVEL_RANKS, tokenizer_file

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
QUALITY_SCORE_THRESHOLD = 0.7

_IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's article text, removing menus, adverts, comments and markup."""
    pages = with_main_text(read_corpus_table(spark, source, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests to compare with another tokenizer."""
    codec = Codec(spark, tokenizer_file(BYTE_LEVEL_RANKS, tokenizer_dir))

    # Token IDs are twice the size of the text, so hash them inside the UDF.
    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        token_ids = codec.encode(texts)
        little_endian = (row.values.to_numpy().astype("<u4") for row in token_ids)
        report = {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _sha256_digests(little_endian),
            "decoded_sha256": _sha256_digests(codec.decode(token_ids).to_pylist()),
        }
        return pa.record_batch(report).to_struct_array()

    schema = "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    report = make_batch_udf(round_trip_batch, schema)(docs.text.cast("string"))
    return with_struct_fields(docs, report, schema).drop("text")


def quality_verdicts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's text statistics, tokenizer fertility and quality filter result."""
    return with_quality(
        read_corpus_table(spark, source, "documents"), tokenizer_dir
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_for"),
        *("script", "chars_per_token", "fallback_share", "token_entropy"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the ``STRONG_KINDS``.

    An assignment's span includes its label. ``value_spans`` lists all spans without labels.
    """
    docs = with_secrets(
        read_corpus_table(spark, source, "documents").select("doc_id", "text")
    )
    value_spans = _format_spans(docs.secrets, "value_start").alias("value_spans")
    return docs.select(
        "doc_id", *_build_span_report(docs.secrets, STRONG_KINDS), value_spans
    )


def duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate cluster, closest match and ``kept`` flag."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, source, "documents"))
    return clusters.selectExpr("*", "doc_id = class_id AS kept")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    docs, items = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids = "sort_array(array_distinct(array_compact(matches.item_id)))"
    return with_benchmark_matches(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        f"CAST(size({item_ids}) AS BIGINT) AS n_items",
        f"sha2(array_join({item_ids}, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether ``URL_RULES`` allow or block each page. Unmatched pages are allowed."""
    pages = with_url_verdicts(read_corpus_table(spark, source, "pages"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def personal_data_findings(spark: SparkSession, source: str) -> DataFrame:
    """Redact identifiers and the terms that reveal them in each document, and report the spans."""
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    docs = with_sanitised_text(docs)
    return docs.select(
        "doc_id",
        *_build_span_report(docs.personal_spans, IDENTIFIER_KINDS),
        "sanitised",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being labelled good, holding out 25% for evaluation.

    Metadata features are limited to file-level properties: size and encoding. Language and source
    are excluded so that documents are not scored on their provenance.
    """
    docs, labels = (
        read_corpus_table(spark, source, name) for name in ("documents", "labels")
    )
    docs = docs.selectExpr("doc_id", "nvl(text, '') AS text").selectExpr(
        "*",
        "floor(log2(octet_length(text) + 1)) AS size_class",
        "octet_length(text) = length(text) AS is_ascii",
    )
    feature_config = FeatureConfig(metadata=("size_class", "is_ascii"))
    classifier = fit_classifier(
        docs, labels.where(f"NOT {_IS_HELD_OUT}"), feature_config
    )
    return with_scores(docs, classifier).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"INT(score >= {QUALITY_SCORE_THRESHOLD}D) AS predicted",
    )


def conversation_faults(spark: SparkSession, source: str) -> DataFrame:
    """Report each conversation's validation errors and the minimum-cost edits to repair it."""
    return build_repair_report(read_corpus_table(spark, source, "conversations"))


def strongest_phrases(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    return mine_collocations(read_corpus_table(spark, source, "documents"))


def _build_span_report(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def _format_spans(spans: Column, start_field: str = "start") -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span[start_field], span.end)
    )
    return F.array_join(formatted, ",")


def _sha256_digests(contents: Iterable[bytes]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )
