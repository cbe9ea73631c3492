"""Word, symbol and repetition counts that do not require a tokenizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import mix64, hash_windows
from rollbook.llm.words import Words, encode_utf8

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5


def text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute ``n_words``, ``word_chars``, ``n_symbols`` and two repetition counts per text."""
    encoded = encode_utf8(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.sums(word_lengths(words)),
        "n_symbols": np.array(
            [len(t) - len(t.translate(None, SYMBOLS)) for t in encoded], int
        ),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in encoded], int
        ),
        "n_repeat_words": words.sums(_is_in_repeated_window(words)),
    }


def word_lengths(words: Words) -> np.ndarray:
    """Return the length of each word in code points."""
    return pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()[
        words.codes
    ]


def _count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _is_in_repeated_window(words: Words) -> np.ndarray:
    """Flag words covered by an n-gram that repeats within their text, compared by 64-bit hash."""
    text_indices = words.text_numbers()
    hashes = hash_windows(
        mix64((text_indices << 32 | words.codes).view(np.uint64)), WINDOW_WORDS
    )
    # The hash includes the text index, so a window crossing a text boundary never matches another.
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeat_starts = order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    is_covered = np.zeros(len(text_indices), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[repeat_starts + offset] = True
    return is_covered
