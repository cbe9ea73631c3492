"""Redact personal data (PII) and the terms that could disclose it indirectly.

See ``disclosure`` for term risk scoring and ``terms`` for the generalisations used as replacements.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rollbook.llm.batches import (
    make_batch_udf,
    iter_chunks,
    make_row_udf,
    sum_counts_by,
)
from rollbook.llm.disclosure import DisclosureConfig, score_disclosures
from rollbook.llm.identifiers import (
    IDENTIFIER_PREFILTER_PATTERN,
    Span,
    find_identifiers,
    get_identifier_lineage,
)
from rollbook.llm.rows import (
    join_lookup,
    stage_with_row_ids,
    pack_rows,
    packed_text,
    unpack_rows,
)
from rollbook.llm.terms import (
    COMMON_GENERALISATIONS,
    TERM,
    generalisations,
    build_term_table,
    extract_terms,
)
from rollbook.sources.workspace import stage

REMOVED = "[REMOVED]"
TERMS_IN_MEMORY = 500_000

_SPANS_TYPE = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, replacement: STRING>>"
)
_CONTENTS_SCHEMA = (
    f"identifiers {_SPANS_TYPE}, entities ARRAY<ARRAY<STRING>>, terms ARRAY<STRING>"
)
_RESULT_SCHEMA = f"spans {_SPANS_TYPE}, text STRING"
_COUNTS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configures which entities to protect and how strictly.

    The protected entities are the entries of ``terms`` and all identifiers detected by
    ``find_identifiers``, including every level of their ``get_identifier_lineage``. ``broader``
    maps terms to more general ones; short numbers are generalised by rule. By default, risky terms
    are redacted in every document, since they can disclose an entity even where it is not named.
    If ``everywhere`` is false, documents that mention no entity are left unchanged.
    """

    estimate: DisclosureConfig = DisclosureConfig()
    terms: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=COMMON_GENERALISATIONS.copy)
    everywhere: bool = True

    def read(self, text: str) -> tuple[list[Span], list[tuple[str, ...]], list[str]]:
        """Extract a text's identifier spans, distinct entity lineages and remaining terms."""
        spans = list(find_identifiers(text))
        terms = extract_terms(_mask_spans(text, spans), self.broader)
        lineages = [
            get_identifier_lineage(span.kind, text[span.start : span.end])
            for span in spans
        ]
        lineages += [(term,) for term in terms & self.terms]
        entities = {
            lineage[: depth + 1]
            for lineage in lineages
            for depth in range(len(lineage))
        }
        return spans, list(entities), list(terms - self.terms)

    def sanitise(
        self,
        text: str | None,
        identifiers: list[dict] | None,
        risky_terms: Collection[str],
    ) -> tuple[list[Span], str] | None:
        """Return the spans (identifiers first) and redacted text, or None if there are no spans."""
        spans = [Span(**span) for span in identifiers or ()]
        masked = _mask_spans(text or "", spans)
        if to_redact := {
            t
            for t in extract_terms(masked, self.broader)
            if t in risky_terms or t in self.terms
        }:
            for match in TERM.finditer(masked):
                chain = [*generalisations(match[0].lower(), self.broader), REMOVED]
                # A term also discloses its ancestors, so generalise past the highest unsafe level.
                if unsafe_levels := [
                    level for level, term in enumerate(chain) if term in to_redact
                ]:
                    spans.append(
                        Span("term", *match.span(), chain[unsafe_levels[-1] + 1])
                    )
        return (spans, _replace_spans(text, spans)) if spans else None


def with_sanitised_text(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``personal_spans`` and a ``sanitised`` text column with those spans replaced.

    Each identifier is replaced with its type name. A protected or risky term is replaced with its
    nearest safe generalisation, or removed. Spans use code point offsets and are ordered by kind,
    then by start. Overlapping spans are replaced together, using the earliest span's replacement.

    Null and empty texts have no spans and are unchanged, and empty input gives empty output. Texts
    are never truncated. Duplicate rows are counted according to ``DisclosureConfig`` and all get
    the result. A term exactly at the threshold is risky. Existing columns with the same names as
    the added columns are overwritten.
    """
    text = packed_text(text_col)
    scanned_df, no_entity_df = _split_by_entity_mentions(pack_rows(docs), text, policy)
    risky_terms = _score_terms(
        scanned_df, no_entity_df, text, docs.count(), policy
    ).where("is_risky")
    risky_terms = stage(risky_terms.select("term").distinct(), "risky-terms")
    is_exposed = F.lit(policy.everywhere) | F.expr("size(entities) > 0").eqNullSafe(
        True
    )
    df = scanned_df.unionByName(no_entity_df, allowMissingColumns=True)
    df = df.select("row", "identifiers", is_exposed.alias("is_exposed"))
    # Broadcast the risky terms if they fit in memory; otherwise join them to each text's terms.
    sanitise_fn = (
        _sanitise_with_broadcast
        if risky_terms.count() <= TERMS_IN_MEMORY
        else _sanitise_with_join
    )
    sanitised = sanitise_fn(df, text, risky_terms, policy).select(
        "row",
        F.coalesce("result.spans", F.array()).alias("personal_spans"),
        F.coalesce("result.text", text).alias("sanitised"),
    )
    return unpack_rows(sanitised)


def score_corpus_disclosures(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text_col: str = "text",
) -> DataFrame:
    """Run ``score_disclosures`` on a corpus to measure how much each term reveals per entity."""
    text = packed_text(text_col)
    return _score_terms(
        *_split_by_entity_mentions(pack_rows(docs), text, policy),
        text,
        docs.count(),
        policy,
    )


def _split_by_entity_mentions(
    df: DataFrame, text: Column, policy: SanitisationPolicy
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may mention an entity (scanned once and staged) and the rest."""
    may_mention_entity = text.rlike(
        "" if policy.terms else IDENTIFIER_PREFILTER_PATTERN
    ).eqNullSafe(True)
    contents = make_row_udf(policy.read, _CONTENTS_SCHEMA)(text).alias("contents")
    scanned_df = (
        df.where(may_mention_entity).select("row", contents).select("row", "contents.*")
    )
    return stage(scanned_df, "contents"), df.where(~may_mention_entity)


def _score_terms(
    scanned_df: DataFrame,
    no_entity_df: DataFrame,
    text: Column,
    n_docs: int,
    policy: SanitisationPolicy,
) -> DataFrame:
    entity_docs = scanned_df.where("size(entities) > 0").withColumn(
        "text_id", F.xxhash64(text)
    )
    background_counts = scanned_df.where("size(entities) = 0").selectExpr(
        "explode(terms) AS term", "1L AS n"
    )
    background_counts = background_counts.union(
        _partial_frequencies(no_entity_df.select(text), policy)
    )
    return score_disclosures(
        entity_docs, background_counts, max(n_docs, 1), policy.estimate
    )


def _partial_frequencies(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Compute partial document frequencies, pre-aggregated in each task with bounded memory."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for (chunk,) in (
            chunk for batch in batches for chunk in iter_chunks(batch.columns)
        ):
            term_table = build_term_table(chunk, policy.broader)
            partial_counts.append(
                pa.table({"term": term_table.terms, "n": np.bincount(term_table.codes)})
            )
            if sum(map(len, partial_counts)) >= 2 * TERMS_IN_MEMORY:
                yield from _sorted_totals(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from _sorted_totals(partial_counts)

    return texts.mapInArrow(count_terms, "term STRING, n BIGINT")


def _sorted_totals(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    """Sum the counts per term and sort similar rows together to improve shuffle compression."""
    totals = sum_counts_by("term", partial_counts)
    with_size = totals.append_column("size", pc.binary_length(totals["term"]))
    order = pc.sort_indices(
        with_size, [(name, "ascending") for name in ("n", "size", "term")]
    )
    return totals.take(order).to_batches(_COUNTS_PER_BATCH)


def _sanitise_with_broadcast(
    df: DataFrame, text: Column, risky_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Add ``result`` using broadcast terms. Only texts needing redaction are processed per row."""
    broadcast_terms = df.sparkSession.sparkContext.broadcast(
        frozenset(t for (t,) in risky_terms.collect())
    )
    result_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def sanitise_batch(texts: pa.Array, identifiers: pa.Array) -> pa.Array:
        term_table = build_term_table(texts, policy.broader)
        terms = term_table.terms.to_numpy(zero_copy_only=False)
        is_risky = np.fromiter(
            map(broadcast_terms.value.__contains__, terms), bool, len(terms)
        )
        needs_redaction = identifiers.is_valid().to_numpy(zero_copy_only=False)
        needs_redaction[term_table.text_numbers[is_risky[term_table.codes]]] = True
        results = [None] * len(texts)
        for i in np.flatnonzero(needs_redaction):
            results[i] = policy.sanitise(
                texts[i].as_py(), identifiers[i].as_py(), broadcast_terms.value
            )
        return pa.array(results, result_type)

    exposed_text = F.when(F.col("is_exposed"), text)
    return df.withColumn(
        "result",
        make_batch_udf(sanitise_batch, _RESULT_SCHEMA)(exposed_text, "identifiers"),
    )


def _sanitise_with_join(
    df: DataFrame, text: Column, risky_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Add the same ``result`` as the broadcast path, joining each text to its own risky terms."""

    def get_terms(text: str | None) -> list[str]:
        return policy.read(text or "")[2]

    def sanitise_row(
        text: str | None, identifiers: list[dict] | None, row_terms: list[str] | None
    ) -> object:
        return policy.sanitise(text, identifiers, set(row_terms or ()))

    df = stage_with_row_ids(df, "exposed")
    exposed_text = F.when(F.col("is_exposed"), text)
    term = F.explode(make_row_udf(get_terms, "ARRAY<STRING>")(exposed_text)).alias(
        "term"
    )
    by_row = join_lookup(df.select("row_id", term), risky_terms, ["term"]).groupBy(
        "row_id"
    )
    risky_terms_by_row = stage(
        by_row.agg(F.collect_list("term").alias("own")), "risky-by-text"
    )
    result = make_row_udf(sanitise_row, _RESULT_SCHEMA)(
        exposed_text, "identifiers", "own"
    )
    return df.join(risky_terms_by_row, "row_id", "left").withColumn("result", result)


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace the spans with spaces, preserving character offsets."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        parts += [text[cursor : span.start], " " * (span.end - max(span.start, cursor))]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _replace_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
