"""Mine collocations: frequent phrases whose parts rarely occur separately.

Split a phrase with count a into a prefix with count l and a suffix with count r. Then
a * a / (l * r) equals P(suffix | prefix) * P(prefix | suffix). A phrase's score is the minimum of
this value over all split points, in integer parts per million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.phrases import MiningConfig, mine_frequent_phrases
from rollbook.llm.rows import join_lookup
from rollbook.session import get_shuffle_partitions
from rollbook.sources.workspace import stage

MAX_PHRASES_PER_LANGUAGE = 2_000
# A phrase is subsumed when a longer one accounts for at least this percentage of its occurrences.
SUBSUMPTION_PERCENT = 50

_PHRASE_KEYS = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    config: MiningConfig = MiningConfig(),
    per_language: int = MAX_PHRASES_PER_LANGUAGE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the top-scoring phrases per language, with ``rank`` and language word count ``n``.

    Ties are broken by descending frequency, then UTF-8 order. See ``mine_frequent_phrases`` for
    tokenisation and edge-case handling.
    """
    counts = mine_frequent_phrases(docs, config, text_col, lang_col)
    totals = counts.where("n_words = 0").select("lang", "n")
    top_phrases = _select_top_phrases(score_phrases(counts), per_language).join(
        totals, "lang"
    )
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def score_phrases(
    counts: DataFrame, subsumption_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Score the multi-word phrases from ``mine_frequent_phrases`` that are not subsumed.

    ``l`` and ``r`` come from the lowest-scoring split, the earliest on ties. Arithmetic is exact.
    """
    unpivot_expr = """stack(2,
        true, substring_index(phrase, ' ', cut), false, substring_index(phrase, ' ', cut - n_words)
    ) AS (is_first, part)"""
    phrase_parts = (
        stage(
            _drop_subsumed_phrases(counts.where("n_words > 1"), subsumption_percent),
            "candidates",
        )
        .selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
        .selectExpr(*_PHRASE_KEYS, "a", "cut", unpivot_expr)
    )
    score_expr = f"({_cast_to_decimal('a')} * {_cast_to_decimal('a')} * 1000000) DIV ({_cast_to_decimal('l')} * {_cast_to_decimal('r')})"
    return (
        join_lookup(
            phrase_parts,
            counts.selectExpr("lang", "phrase AS part", "n"),
            ["lang", "part"],
        )
        .repartition(*_PHRASE_KEYS)
        .groupBy(*_PHRASE_KEYS, "a", "cut")
        .agg(
            F.expr("max(IF(is_first, n, 0)) AS l"),
            F.expr("max(IF(is_first, 0, n)) AS r"),
        )
        .groupBy(*_PHRASE_KEYS, "a")
        .agg(F.expr(f"min(struct({score_expr} AS score, cut, l, r)) AS weakest"))
        .select(*_PHRASE_KEYS, "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _drop_subsumed_phrases(phrases: DataFrame, subsumption_percent: int) -> DataFrame:
    """Drop subsumed phrases in one aggregation over each phrase's subphrases, itself included."""
    return (
        phrases.selectExpr("*", "explode(sequence(2, n_words)) AS length")
        .selectExpr("*", "explode(sequence(1, n_words - length + 1)) AS start")
        .withColumn(
            "phrase",
            F.expr("array_join(slice(split(phrase, ' '), start, length), ' ')"),
        )
        .groupBy(*_PHRASE_KEYS, "length")
        .agg(
            F.expr("max(IF(length = n_words, n, 0)) AS a"),
            F.expr("max(IF(length < n_words, n, NULL)) AS longer"),
        )
        .where(
            f"longer IS NULL OR 100 * {_cast_to_decimal('longer')} < {subsumption_percent} * {_cast_to_decimal('a')}"
        )
        .selectExpr(*_PHRASE_KEYS, "length AS n_words", "a")
    )


def _select_top_phrases(scored: DataFrame, per_language: int) -> DataFrame:
    """Select the top phrases per language, ranking by salt first to bound the final window size."""
    salt = f"pmod(hash(phrase), {get_shuffle_partitions(scored.sparkSession)})"
    for partition_by in (f"lang, {salt}", "lang"):
        rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, a DESC, phrase)"
        scored = scored.withColumn("rank", F.expr(rank_expr).cast("long"))
        scored = scored.where(F.col("rank") <= per_language)
    return scored


def _cast_to_decimal(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(19, 0))"
