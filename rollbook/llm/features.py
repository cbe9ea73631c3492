"""Encode documents as sparse vectors of hashed words, structural statistics and metadata."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.factorisation import SparseRows
from rollbook.llm.text_statistics import text_statistics, word_lengths
from rollbook.llm.words import WHITE_SPACE, Words, encode_utf8, hash_texts, split_words

# Each statistic is interpolated between its two nearest knots, so its effect can be nonlinear.
_KNOTS = 9
_N_STATISTICS = 14
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    string.punctuation,
)
_LONG_TEXT_WORDS = 100_000
_LONG_WORD_CHARS = 20


@dataclass(frozen=True)
class FeatureConfig:
    """Classifier feature settings. ``metadata`` lists the columns used as categorical features.

    No feature depends on corpus statistics, so a document has the same vector in any table.
    """

    metadata: tuple[str, ...] = ()
    word_buckets: int = 1 << 17
    metadata_buckets: int = 1 << 12

    def __len__(self) -> int:
        return self.word_buckets + _N_STATISTICS * _KNOTS + self.metadata_buckets + 1

    def of(self, texts: pa.Array, metadata_hashes: pa.ListArray) -> SparseRows:
        """Vectorise each text as L2-normalised word features followed by the remaining features."""
        words = split_words(texts, WHITE_SPACE)
        text_indices, buckets, counts = self._word_counts(words)
        n_distinct = np.bincount(text_indices, minlength=len(texts))

        scaled = np.clip(_compute_text_statistics(texts, words, n_distinct), 0, 1) * (
            _KNOTS - 1
        )
        lower = np.minimum(scaled.astype(np.int64), _KNOTS - 2)
        knot_ids = self.word_buckets + _KNOTS * np.arange(_N_STATISTICS) + lower
        hashes = (
            metadata_hashes.flatten().to_numpy().reshape(len(texts), len(self.metadata))
        )
        bias_ids = np.full((len(texts), 1), len(self) - 1)
        category_ids = np.hstack(
            [bias_ids - 1 - hashes % self.metadata_buckets, bias_ids]
        )
        extra_ids = np.hstack([knot_ids, knot_ids + 1, category_ids])
        extra_values = np.hstack(
            [lower + 1 - scaled, scaled - lower, np.ones(category_ids.shape)]
        )

        insert_offsets = np.repeat(
            lengths_to_offsets(n_distinct)[1:], extra_ids.shape[1]
        )
        values = np.insert(
            np.sqrt(counts / words.counts[text_indices]),
            insert_offsets,
            extra_values.ravel(),
        )
        return SparseRows(
            np.insert(buckets, insert_offsets, extra_ids.ravel()).astype(np.int32),
            values.astype(np.float32),
            lengths_to_offsets(n_distinct + extra_ids.shape[1]),
        )

    def _word_counts(self, words: Words) -> tuple[np.ndarray, ...]:
        """Count words per text and hash bucket, after lowercasing and trimming punctuation."""
        normalised = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary.view(pa.large_string())), ".,;:!?\"'()"
        )
        buckets = (hash_texts(normalised) % np.uint64(self.word_buckets)).astype(
            np.int64
        )
        keys = words.text_numbers() * self.word_buckets + buckets[words.codes]
        unique_keys, counts = np.unique(keys, return_counts=True)
        return *np.divmod(unique_keys, self.word_buckets), counts


def _compute_text_statistics(
    texts: pa.Array, words: Words, n_distinct: np.ndarray
) -> np.ndarray:
    """Compute per-text statistics scaled to roughly [0, 1]. Square roots spread out small ratios."""
    encoded = encode_utf8(texts)
    stats = text_statistics(texts, words)
    lengths = word_lengths(words)

    def count_chars(characters: str) -> np.ndarray:
        target_bytes = characters.encode()
        return np.array(
            [len(text) - len(text.translate(None, target_bytes)) for text in encoded]
        )

    n_words, n_chars = (
        np.maximum(stats[name], 1) for name in ("n_words", "word_chars")
    )
    n_lines = count_chars("\n") + 1
    log_sizes = np.log1p([words.counts, words.counts / n_lines]) / np.log(
        _LONG_TEXT_WORDS
    )
    ratios = [
        stats["word_chars"] / n_words / _LONG_WORD_CHARS,
        words.sums(lengths <= 3) / n_words,
        words.sums(lengths >= _LONG_WORD_CHARS) / n_words,
        1 - n_distinct / n_words,
        stats["n_repeat_words"] / n_words,
        stats["n_dup_lines"] / n_lines,
        stats["n_symbols"] / n_chars,
        *(count_chars(characters) / n_chars for characters in _BYTE_CLASSES),
    ]
    return np.vstack([log_sizes, np.sqrt(ratios)]).T
