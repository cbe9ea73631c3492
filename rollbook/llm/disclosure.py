"""Score how much terms disclose about protected entities, based on corpus co-occurrence.

The model follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (2016). An entity c carries IC(c) = -log p(c) bits, and a term t discloses
PMI(c; t) = log p(c | t) / p(c) of them. The term is risky if that is at least IC(c) / alpha. All
probabilities are relative document frequencies over the whole corpus.

Most identifiers occur once, so unsmoothed estimates would make every rare co-occurring word look
risky. Entities therefore form a hierarchy, such as address, domain and entity kind. The estimate
of p(c | t) is smoothed towards what t discloses about the parent of c, which is in turn smoothed
towards the grandparent. Rare entities thus rely on their ancestors' counts and frequent entities
on their own, with no minimum count threshold between the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.rows import join_lookup
from rollbook.operators.counting import count_by
from rollbook.operators.joins import join_group_totals, bloom_prefilter
from rollbook.session import run_concurrently
from rollbook.sources.workspace import stage

LINEAGE_DEPTH = 3

_FLOAT_TOLERANCE = 1e-9
# Order-independent hash of the set of texts containing an entity or term.
_TEXT_SET_HASH_SQL = "bit_xor(xxhash64(text_id))"
# Cap the Bloom filter's broadcast size at about 10 MB, regardless of the number of terms.
_FILTER_WORDS = 1 << 18


@dataclass(frozen=True)
class DisclosureConfig:
    """Parameters for estimating disclosure. Raising ``alpha`` above 1 gives stricter protection.

    ``prior_texts`` is the weight of the parent's estimate, in documents. The most duplicated text
    containing both an entity and a term counts as ``first_text`` documents, whatever its copy count.
    """

    alpha: float = 1.1
    prior_texts: float = 2
    first_text: float = 0.25

    def __post_init__(self) -> None:
        if self.alpha < 1 or self.prior_texts < 0 or not 0 < self.first_text <= 1:
            raise ValueError(
                "need alpha >= 1, prior_texts >= 0 and 0 < first_text <= 1"
            )


def score_disclosures(
    entity_docs: DataFrame,
    background_counts_df: DataFrame,
    n_docs: int,
    config: DisclosureConfig,
) -> DataFrame:
    """Compute the bits each term discloses about each co-occurring entity, with an ``is_risky`` flag.

    ``entity_docs`` has one row per document containing entities, with its ``entities`` (lineages
    starting at the entity kind), its ``terms`` and a ``text_id`` shared by duplicates.
    ``background_counts_df`` has partial counts ``n`` of each ``term`` in the remaining documents.

    Entities that occur in the same texts have equal scores, as do terms. Only these equivalence
    classes are paired, so the cost of a long list of names and addresses is linear. Each output
    ``entity`` represents ``n_entities`` entities. Terms proven safe by counts alone are omitted.
    """
    (mentions_df, entity_classes_df), term_occurrences_df = run_concurrently(
        entity_docs.sparkSession,
        lambda: _build_entity_tables(entity_docs),
        lambda: _find_term_occurrences(
            entity_docs,
            _find_candidate_terms(entity_docs, background_counts_df, n_docs, config),
        ),
    )
    cooccurrences_df = stage(
        _deduplicate_per_text(mentions_df, "texts", "n")
        .join(_deduplicate_per_text(term_occurrences_df, "term_texts"), "text_id")
        .groupBy("texts", "term_texts")
        .agg(F.sum("n").alias("n_together"), F.max("n").alias("most_copies")),
        "together",
    )
    class_pairs_df = join_lookup(
        cooccurrences_df.select("texts", "term_texts"), entity_classes_df, ["texts"]
    )
    levels_df = class_pairs_df.selectExpr(
        "entity", "n_entities", "term_texts", "inline(ancestry)"
    )
    pair_counts_df = (
        join_lookup(levels_df, cooccurrences_df, ["texts", "term_texts"])
        .groupBy("entity", "n_entities", "term_texts")
        .agg(
            _collect_sorted("depth, n_entity, n_together, most_copies").alias("levels")
        )
    )
    terms = term_occurrences_df.select("term_texts", "term", "n_term").distinct()
    return (
        pair_counts_df.join(terms, "term_texts")
        .withColumn("own", F.element_at("levels", -1))
        .selectExpr(
            *(
                "entity",
                "n_entities",
                "term",
                "own.n_entity",
                "n_term",
                "own.n_together",
            ),
            f"log2({n_docs} / own.n_entity) AS entity_bits",
            f"log2({_build_lift_sql(n_docs, config)}) AS disclosed_bits",
        )
        .selectExpr(
            "*",
            # An entity present in every document carries no information, so it cannot be disclosed.
            f"""entity_bits > 0 AND disclosed_bits >= entity_bits / {config.alpha} - {_FLOAT_TOLERANCE}
                AS is_risky""",
        )
    )


def _build_lift_sql(n_docs: int, config: DisclosureConfig) -> str:
    """Build SQL for the lift p(c | t) / p(c), smoothed from the kind down with a prior lift of 1."""
    discount_sql = f"(c.most_copies - {config.first_text}D)"
    prior_sql = f"{config.prior_texts}D"
    evidence_sql = f"(c.n_together - {discount_sql}) * {n_docs} / c.n_entity"
    smoothed_lift_sql = f"({evidence_sql} + {prior_sql} * parent) / (n_term - {discount_sql} + {prior_sql})"
    return f"aggregate(levels, 1D, (parent, c) -> {smoothed_lift_sql})"


def _find_candidate_terms(
    entity_docs: DataFrame,
    background_counts_df: DataFrame,
    n_docs: int,
    config: DisclosureConfig,
) -> DataFrame:
    """Return potentially risky terms with their document frequencies.

    The broadest entity for which a term is risky must have an unsmoothed p(c | t) of at least
    p(c) ^ (1 - 1 / alpha). A term found mostly in documents without entities is therefore safe.
    """
    min_cooccurrence_rate = n_docs ** (1 / config.alpha - 1) - _FLOAT_TOLERANCE
    term_counts_df = (
        entity_docs.selectExpr("explode(terms) AS term", "1L AS n", "1L AS n_beside")
        .union(background_counts_df.selectExpr("term", "n", "0L"))
        .groupBy("term")
        .agg(F.sum("n").alias("n_term"), F.sum("n_beside").alias("n_beside"))
    )
    candidates_df = term_counts_df.where(
        F.col("n_beside") >= min_cooccurrence_rate * F.col("n_term")
    )
    return stage(candidates_df.drop("n_beside"), "doubtful-terms")


def _find_term_occurrences(entity_docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the distinct (text, term) pairs for ``terms``, with a hash of each term's text set.

    Most words are not in ``terms``, so a Bloom filter drops them before the join's shuffle.
    """
    exploded_df = entity_docs.selectExpr("text_id", "explode(terms) AS term")
    occurrences_df = join_lookup(
        bloom_prefilter(exploded_df, terms, ["term"], _FILTER_WORDS), terms, ["term"]
    )
    # Stage the result so the aggregation and the join back do not each recompute the lookup.
    occurrences_df = stage(occurrences_df.distinct(), "terms-in-texts")
    aggregations = {"term_texts": _TEXT_SET_HASH_SQL}
    return stage(
        join_group_totals(occurrences_df, ["term"], aggregations, "true", "text_id"),
        "uses",
    )


def _build_entity_tables(entity_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return entity mentions per text with copy count ``n``, and entity classes by ``ancestry``."""
    mention_counts_df = count_by(
        entity_docs.selectExpr("text_id", "explode(entities) AS line"),
        "text_id",
        "line",
    )
    aggregations = {"n_entity": "sum(n)", "texts": _TEXT_SET_HASH_SQL}
    mentions_df = stage(
        join_group_totals(mention_counts_df, ["line"], aggregations, "true", "text_id"),
        "mentions",
    )
    # A text containing an entity also contains its ancestors, so a window finds them without a join.
    ancestor_exprs = (
        f"""max(IF(size(line) = {depth + 1}, struct({depth} AS depth, texts, n_entity), NULL))
            OVER (PARTITION BY text_id, slice(line, 1, {depth + 1}))"""
        for depth in range(LINEAGE_DEPTH)
    )
    entity_classes_df = (
        mentions_df.repartition("text_id")
        .selectExpr("*", f"array({', '.join(ancestor_exprs)}) AS ancestors")
        .groupBy(F.expr("slice(ancestors, 1, size(line)) AS ancestry"), "texts")
        .agg(
            F.expr("min(element_at(line, -1)) AS entity"),
            F.expr("sum(n) DIV max(n_entity) AS n_entities"),
        )
    )
    return mentions_df, stage(entity_classes_df, "entity-classes")


def _deduplicate_per_text(df: DataFrame, *columns: str) -> DataFrame:
    return df.select("text_id", *columns).repartition("text_id").distinct()


def _collect_sorted(columns: str) -> Column:
    return F.expr(f"sort_array(collect_list(struct({columns})))")
