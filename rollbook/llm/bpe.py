"""Byte-level BPE using a sentencepiece model serialised from a rank file.

Sentencepiece merges the adjacent pair whose concatenation scores highest, leftmost first. Mapping
each byte to one character, using the negated rank as the score and disabling normalisation exactly
reproduces the merge order of a byte-level tokenizer. No training is involved.
"""

from __future__ import annotations

import codecs
import re
import struct
import sys
from collections.abc import Mapping
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.batches import make_batch_udf, with_struct_fields
from rollbook.llm.vocabularies import SPLIT_PATTERN, read_ranks
from rollbook.llm.words import WHITE_SPACE, Words, encode_utf8, byte_mask

# Map byte b to U+0100 + b, a range that sentencepiece does not treat specially.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

# Possible UTF-8 lead bytes of a whitespace character.
_WHITE_SPACE_LEAD_BYTES = WHITE_SPACE + b"\xc2\xe1\xe2\xe3"
_SURROGATES = slice(0xD800, 0xE000)
_ENCODED_SCHEMA = "token_ids ARRAY<INT>, n_tokens BIGINT"

# Field numbers and enum values from sentencepiece's model protobuf.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def with_token_ids(
    docs: DataFrame, ranks_file: Path | str, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, without a shuffle.

    Each match of ``SPLIT_PATTERN`` is encoded independently, and special tokens are treated as
    ordinary text. Null or empty texts produce no tokens, and rank ties merge leftmost first. Texts
    are never truncated, duplicate rows are each encoded, and existing columns with the output
    names are replaced. The broadcast is a few times the size of the rank file.
    """
    codec = Codec(docs.sparkSession, ranks_file)

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        fields = [ids, ids.value_lengths().cast(pa.int64())]
        return pa.StructArray.from_arrays(fields, ["token_ids", "n_tokens"])

    encoded = make_batch_udf(encode, _ENCODED_SCHEMA)(docs[text_col].cast("string"))
    return with_struct_fields(docs, encoded, _ENCODED_SCHEMA)


def with_decoded_bytes(
    encoded: DataFrame, ranks_file: Path | str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, replacing any existing one.

    The output is binary because a slice of ids may end mid-character. A null or empty list decodes
    to empty bytes, and a list containing a null or out-of-vocabulary id decodes to null.
    """
    decode_udf = make_batch_udf(
        Codec(encoded.sparkSession, ranks_file).decode, "BINARY"
    )
    return encoded.withColumn("decoded", decode_udf(encoded[ids_col]))


class Codec:
    """A BPE encoder and decoder built from a rank file and broadcast to executors."""

    def __init__(self, spark: SparkSession, ranks_file: Path | str) -> None:
        ranks = read_ranks(ranks_file)
        model = load_model(ranks)
        self._encoder = spark.sparkContext.broadcast((model, ranks, get_split_regex()))
        self._tokens = spark.sparkContext.broadcast(_get_token_bytes(model))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return encode_texts(texts, *self._encoder.value)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.value
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.take(masked_ids)), b""
        )


def encode_texts(
    texts: pa.Array,
    model: SentencePieceProcessor,
    ranks: Mapping[bytes, int],
    pattern: re.Pattern,
) -> pa.ListArray:
    """Encode texts as token ids, processing each distinct word and pre-token only once."""
    words = _split_before_spaces(texts)
    matches = [pattern.findall(word.decode()) for word in encode_utf8(words.vocabulary)]
    dict_encoded = pa.array(
        chain.from_iterable(matches), pa.large_string()
    ).dictionary_encode()
    counts = np.fromiter(map(len, matches), np.int64, len(matches))
    pre_tokens = Words(dict_encoded.dictionary, dict_encoded.indices.to_numpy(), counts)

    unique_pre_tokens = encode_utf8(pre_tokens.vocabulary)
    ids = model.encode(list(map(_bytes_to_chars, unique_pre_tokens)), num_threads=1)
    # A pre-token in the vocabulary becomes a single token, even if no merge sequence produces it.
    for i, rank in enumerate(map(ranks.get, unique_pre_tokens)):
        if rank is not None:
            ids[i] = [rank]
    return words.spell_out(pre_tokens.spell_out(pa.array(ids, pa.list_(pa.int32()))))


@cache
def get_split_regex() -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` with tiktoken's letter, number and whitespace ranges.

    Regex libraries follow different Unicode versions and disagree on thousands of recent
    characters. Each class is therefore derived once by filtering all code points through tiktoken.
    """
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_char_class(char_class: str) -> str:
        encoding = tiktoken.Encoding(
            "", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
        members = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    letter, number, space = map(expand_char_class, (r"\p{L}", r"\p{N}", r"\s"))
    expansions = {
        r"[^\s\p{L}\p{N}]": f"[^{space}{letter}{number}]",
        r"\p{L}": f"[{letter}]",
        r"\p{N}": f"[{number}]",
        r"\s": f"[{space}]",
        r"\S": f"[^{space}]",
    }
    class_pattern = "|".join(map(re.escape, expansions))
    return re.compile(
        re.sub(class_pattern, lambda match: expansions[match[0]], SPLIT_PATTERN)
    )


def load_model(ranks: Mapping[bytes, int]) -> SentencePieceProcessor:
    """Build a sentencepiece model from a vocabulary, using ranks as piece ids."""
    return SentencePieceProcessor(model_proto=serialise_model(ranks))


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a vocabulary, which must contain all 256 single bytes, as a sentencepiece model."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    by_rank = {rank: token for token, rank in ranks.items() if token}
    pieces = [
        (
            (_bytes_to_chars(by_rank[rank]), _NORMAL)
            if rank in by_rank
            else (f"<free {rank}>", _CONTROL)
        )
        for rank in range(max(by_rank) + 1)
    ]
    fields = [
        (
            _PIECES,
            _encode_proto_message(
                {_PIECE_TEXT: text, _PIECE_SCORE: -float(rank), _PIECE_TYPE: piece_type}
            ),
        )
        for rank, (text, piece_type) in enumerate([*pieces, ("<unk>", _UNKNOWN)])
    ]
    normalizer_spec = {
        _NORMALIZER_NAME: "identity",
        _ADD_DUMMY_PREFIX: False,
        _REMOVE_EXTRA_WHITESPACES: False,
        _ESCAPE_WHITESPACES: False,
    }
    fields.append((_TRAINER_SPEC, _encode_proto_message({_MODEL_TYPE: _BPE})))
    fields.append((_NORMALIZER_SPEC, _encode_proto_message(normalizer_spec)))
    return b"".join(_encode_proto_field(number, value) for number, value in fields)


def _split_before_spaces(texts: pa.Array) -> Words:
    """Split before each space not followed by whitespace, which is always a pre-token boundary."""
    encoded = encode_utf8(texts)
    joined = b"".join(encoded)
    text_starts = lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded))
    )
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[:-2] = (
        byte_mask(joined, b" ")[:-1] & ~byte_mask(joined, _WHITE_SPACE_LEAD_BYTES)[1:]
    )
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.cut(
        joined, boundaries, np.diff(np.searchsorted(boundaries, text_starts))
    )


def _bytes_to_chars(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _get_token_bytes(model: SentencePieceProcessor) -> pa.BinaryArray:
    """Return each token id's bytes by inverting the byte mapping. Unused ids map to null."""
    ids = list(range(model.unk_id()))
    pieces = model.id_to_piece(ids)
    tokens = [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
    return pa.array(tokens, pa.binary(), mask=np.array(model.is_control(ids)))


def _encode_proto_message(fields: Mapping[int, object]) -> bytes:
    return b"".join(
        _encode_proto_field(number, value) for number, value in fields.items()
    )


def _encode_proto_field(number: int, value: int | float | str | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return _encode_varint(number << 3 | 2) + _encode_varint(len(payload)) + payload


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
