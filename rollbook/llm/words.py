"""Split batches of texts into dictionary-encoded words without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from rollbook.llm.arrays import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    ``codes`` are indices into ``vocabulary``, and text i has ``counts[i]`` words.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    counts: np.ndarray

    @staticmethod
    def cut(data: bytes, offsets: np.ndarray, counts: np.ndarray) -> Words:
        """Slice ``data`` into words at consecutive offsets and dictionary-encode them."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        encoded = words.dictionary_encode()
        return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def spell_out(self, lists_by_code: pa.ListArray) -> pa.ListArray:
        """Look up each word's list by vocabulary code and concatenate the lists per text."""
        by_word = lists_by_code.take(self.codes)
        offsets = by_word.offsets.take(lengths_to_offsets(self.counts))
        return pa.ListArray.from_arrays(offsets, by_word.values)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.counts)])


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8 bytes, treating nulls as empty strings."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encode_utf8(texts)), np.uint64, len(texts)
    )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split on ``separators``, which must be ASCII and include a space. Nulls yield no words."""
    encoded = encode_utf8(texts)
    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return _split_segments(b" ".join([b"", *encoded, b""]), separators, text_starts)


def split_clauses(texts: pa.Array, clause_seps: bytes, word_seps: bytes) -> Words:
    """Split texts on ASCII ``clause_seps``, then into words, treating each clause as a text."""
    joined = clause_seps[:1].join([b"", *encode_utf8(texts), b""])
    return _split_segments(
        joined, clause_seps + word_seps, np.flatnonzero(byte_mask(joined, clause_seps))
    )


def _split_segments(joined: bytes, separators: bytes, bounds: np.ndarray) -> Words:
    """Split the segments between ``bounds`` into words. Each bound must be a separator's offset."""
    edges = np.flatnonzero(np.diff(byte_mask(joined, separators)))
    starts, ends = edges[::2], edges[1::2]
    counts = np.diff(np.searchsorted(starts, bounds))
    return Words.cut(
        joined.translate(None, separators), lengths_to_offsets(ends - starts), counts
    )


def byte_mask(data: bytes, target_bytes: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that are in ``target_bytes``."""
    table = bytearray(256)
    for byte in target_bytes:
        table[byte] = True
    return np.frombuffer(data.translate(table), bool)
