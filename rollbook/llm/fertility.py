"""Text quality filters based on the fertility of public tokenizers.

Tokenizer vocabularies are trained on natural text. Low-quality text splits into unusually short
tokens, triggers byte fallback, or repeats the same few tokens. Typical values vary widely across
scripts and languages, so each has its own thresholds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rollbook.llm.arrays import is_run_start
from rollbook.llm.batches import make_batch_udf, with_struct_fields
from rollbook.llm.rows import pack_rows, packed_text, unpack_rows
from rollbook.llm.text_statistics import text_statistics, word_lengths
from rollbook.llm.vocabularies import (
    BYTE_LEVEL_RANKS,
    SENTENCEPIECE_MODEL,
    SPLIT_PATTERN,
    read_ranks,
    tokenizer_file,
)
from rollbook.llm.words import WHITE_SPACE, Words, encode_utf8, split_words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Entropy is normalised by its maximum for the text's token count, capped at this many tokens.
# Beyond that, entropy barely grows with text length.
ENTROPY_TOKENS = 256


class QualityThresholds(NamedTuple):
    """The expected range of each metric for natural text."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_fallback_share: float
    least_relative_entropy: float


# Thresholds for the default vocabularies, keyed by script or script/language. They are deliberately
# loose: names, jargon and dialect need twice as many tokens as news text.
QUALITY_THRESHOLDS = {
    "Latin": QualityThresholds(1.6, 8.0, 0.20, 0.77),
    "Latin/de": QualityThresholds(2.2, 8.0, 0.10, 0.78),
    "Latin/en": QualityThresholds(2.2, 8.0, 0.10, 0.80),
    "Latin/es": QualityThresholds(2.0, 8.0, 0.10, 0.78),
    "Latin/fr": QualityThresholds(2.0, 8.0, 0.10, 0.78),
    "Arabic": QualityThresholds(0.8, 4.0, 0.45, 0.50),
    "Cyrillic": QualityThresholds(1.3, 6.0, 0.20, 0.65),
    "Devanagari": QualityThresholds(0.5, 3.0, 0.70, 0.45),
    "Greek": QualityThresholds(0.9, 4.0, 0.45, 0.50),
    "Han": QualityThresholds(0.4, 3.0, 0.80, 0.55),
    "Hangul": QualityThresholds(0.6, 3.0, 0.70, 0.55),
    "Hebrew": QualityThresholds(0.7, 4.0, 0.60, 0.50),
    "Hiragana": QualityThresholds(0.5, 3.0, 0.70, 0.55),
    "Katakana": QualityThresholds(0.5, 3.0, 0.70, 0.55),
    "Thai": QualityThresholds(0.6, 3.0, 0.60, 0.50),
    # Scripts with poor vocabulary coverage fall back to bytes regardless of text quality.
    "Other": QualityThresholds(0.2, 8.0, 1.00, 0.30),
    # Texts containing only digits and symbols.
    "None": QualityThresholds(2.2, 8.0, 0.10, 0.80),
}
_NAMED_SCRIPTS = [
    name
    for name in QUALITY_THRESHOLDS
    if "/" not in name and name not in ("None", "Other")
]
SCRIPTS = ("None", *_NAMED_SCRIPTS, "Other")

# Metrics are noisier for short texts, so thresholds are relaxed by a factor of
# 1 + SCATTER / sqrt(n_words).
SCATTER = 0.8

_SCRIPT_PATTERN = regex.compile(
    "".join(rf"(?P<{script}>\p{{{script}}})|" for script in _NAMED_SCRIPTS)
    + r"(?P<Other>\pL)"
)
_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, script STRING, chars_per_token DOUBLE, fallback_share DOUBLE, "
    "token_entropy DOUBLE, relative_entropy DOUBLE"
)


def with_quality(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    text_col: str = "text",
    language_col: str | None = "lang",
    bands: Mapping[str, QualityThresholds] = QUALITY_THRESHOLDS,
) -> DataFrame:
    """Add quality metrics, the first failed rule as ``rejected_for``, and a ``kept`` flag.

    Text is split into words on ASCII whitespace. Each word is tokenised with a leading space by a
    byte-level and a SentencePiece tokenizer, and these metrics are averaged across the two:
    ``chars_per_token``, ``fallback_share`` (fraction of byte-fallback tokens), ``token_entropy`` in
    bits and ``relative_entropy``. They are checked against the thresholds for the text's ``script``
    and language, falling back to the script alone; a script without thresholds passes. The base
    checks run first: ``base_failed`` flags texts with too few words, or too many words in repeated
    windows (see ``text_statistics``).

    Null or empty text has zero counts and null metrics, and is rejected as too short. A null or
    unknown language uses the script's thresholds. Script ties resolve to the first in ``SCRIPTS``.
    Texts are never truncated, duplicate rows are processed independently, and existing columns with
    the output names are overwritten. Empty input produces empty output.

    No shuffle is required, and only the two vocabularies are broadcast.
    """
    language = F.lit(None) if language_col is None else docs[language_col]
    vocabularies = docs.sparkSession.sparkContext.broadcast(
        _load_vocabularies(tokenizer_dir)
    )
    metrics_udf = make_batch_udf(
        lambda texts: _compute_metrics(texts, vocabularies.value), _METRICS_SCHEMA
    )
    metrics = metrics_udf(docs[text_col].cast("string"))
    is_short = metrics["n_words"] < MIN_WORDS
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
    )
    thresholds = _get_thresholds(metrics["script"], language, bands)
    tolerance = 1 + SCATTER / F.sqrt(F.greatest(metrics["n_words"], F.lit(1)))
    rejection_reason = (
        F.when(is_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(
            metrics["fallback_share"] > thresholds.most_fallback_share * tolerance,
            "byte_fallback",
        )
        .when(
            metrics["chars_per_token"] < thresholds.least_chars_per_token / tolerance,
            "short_tokens",
        )
        .when(
            metrics["chars_per_token"] > thresholds.most_chars_per_token * tolerance,
            "long_tokens",
        )
        .when(
            metrics["relative_entropy"] < thresholds.least_relative_entropy / tolerance,
            "low_entropy",
        )
    )
    result_cols = {
        "base_failed": is_short | is_repetitive,
        "rejected_for": rejection_reason,
        "kept": rejection_reason.isNull(),
    }
    return with_struct_fields(docs, metrics, _METRICS_SCHEMA, **result_cols)


def filter_by_quality(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    text_col: str = "text",
    language_col: str = "lang",
    bands: Mapping[str, QualityThresholds] = QUALITY_THRESHOLDS,
) -> DataFrame:
    """Return the rows that pass the ``with_quality`` checks, unchanged."""
    packed_df = pack_rows(docs).select(
        "row", packed_text(text_col), packed_text(language_col, "lang")
    )
    return unpack_rows(
        with_quality(packed_df, tokenizer_dir, bands=bands).where("kept").select("row")
    )


def _get_thresholds(
    script: Column, language: Column, bands: Mapping[str, QualityThresholds]
) -> QualityThresholds:
    """Look up each row's thresholds and return them as column expressions."""
    threshold_map = F.map_from_arrays(
        F.lit(list(bands)).cast("ARRAY<STRING>"),
        F.lit([list(map(float, band)) for band in bands.values()]).cast(
            "ARRAY<ARRAY<DOUBLE>>"
        ),
    )
    thresholds = F.coalesce(
        threshold_map[F.concat_ws("/", script, language)], threshold_map[script]
    )
    return QualityThresholds(
        *(thresholds[index] for index in range(len(QualityThresholds._fields)))
    )


def _load_vocabularies(
    tokenizer_dir: str | None,
) -> list[tuple[Callable, str, np.ndarray]]:
    """Load a (word encoder, word prefix, byte-fallback mask) tuple for each vocabulary."""
    ranks = read_ranks(tokenizer_file(BYTE_LEVEL_RANKS, tokenizer_dir))
    byte_level = tiktoken.Encoding(
        "fertility", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_partial_utf8 = np.zeros(byte_level.n_vocab, bool)
    for token, rank in ranks.items():
        is_partial_utf8[rank] = token.decode(errors="ignore").encode() != token

    model = tokenizer_file(SENTENCEPIECE_MODEL, tokenizer_dir).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    is_byte = np.array(processor.is_byte(list(range(len(processor)))))
    return [
        (partial(map, byte_level.encode_ordinary), " ", is_partial_utf8),
        (partial(processor.Encode, num_threads=1), "", is_byte),
    ]


def _compute_metrics(
    texts: pa.Array, vocabularies: list[tuple[Callable, str, np.ndarray]]
) -> pa.Array:
    """Compute the ``_METRICS_SCHEMA`` fields for a batch, tokenising each distinct word once."""
    words = split_words(texts, WHITE_SPACE)
    counts = text_statistics(texts, words)
    n_chars = counts["word_chars"] + counts["n_words"]
    distinct_words = [word.decode() for word in encode_utf8(words.vocabulary)]
    metrics_by_vocab = []
    for encode, prefix, is_fallback in vocabularies:
        tokens = pa.array(
            encode([prefix + word for word in distinct_words]), pa.list_(pa.int32())
        )
        metrics_by_vocab.append(
            _compute_token_metrics(words.spell_out(tokens), is_fallback, n_chars)
        )
    means = [
        pa.array(mean, mask=words.counts == 0)
        for mean in np.mean(metrics_by_vocab, axis=0)
    ]
    names = [field.split()[0] for field in _METRICS_SCHEMA.split(", ")]
    return pa.StructArray.from_arrays(
        [*counts.values(), _detect_dominant_scripts(words), *means], names
    )


def _compute_token_metrics(
    tokens: pa.ListArray, is_fallback: np.ndarray, n_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute each text's characters per token, byte-fallback rate, entropy and relative entropy."""
    n_tokens = np.diff(tokens.offsets)
    ids = tokens.values.to_numpy()
    packed_keys = np.sort(np.repeat(np.arange(len(n_tokens)) << 32, n_tokens) | ids)
    run_starts = np.flatnonzero(is_run_start(packed_keys))
    text_indices, token_ids = np.divmod(packed_keys[run_starts], 1 << 32)
    token_probs = np.diff(run_starts, append=len(ids)) / n_tokens[text_indices]
    entropy = np.bincount(
        text_indices, -token_probs * np.log2(token_probs), len(n_tokens)
    )
    return [
        n_chars / np.maximum(n_tokens, 1),
        np.bincount(text_indices, token_probs * is_fallback[token_ids], len(n_tokens)),
        entropy,
        entropy / np.log2(np.clip(n_tokens, 2, ENTROPY_TOKENS)),
    ]


def _detect_dominant_scripts(words: Words) -> pa.Array:
    """Return each text's top script by character count, classifying words by their first letter."""
    trimmed = pc.replace_substring_regex(
        words.vocabulary.view(pa.large_string()), r"^\PL+", ""
    )
    initials = pc.utf8_slice_codeunits(trimmed, 0, 1).dictionary_encode()
    matches = map(_SCRIPT_PATTERN.match, initials.dictionary.to_pylist())
    script_by_initial = np.array(
        [SCRIPTS.index(m.lastgroup) if m else 0 for m in matches], int
    )
    script_ids = script_by_initial[initials.indices.to_numpy()][words.codes]
    char_counts = np.bincount(
        words.text_numbers() * len(SCRIPTS) + script_ids,
        word_lengths(words) * (script_ids > 0),
        len(words.counts) * len(SCRIPTS),
    )
    return pa.array(SCRIPTS).take(char_counts.reshape(-1, len(SCRIPTS)).argmax(axis=1))
