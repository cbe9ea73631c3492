"""Tests that the serialised sentencepiece model matches tiktoken and round-trips text exactly."""

from __future__ import annotations

import sys

import pyarrow as pa
import pytest
import tiktoken

from rollbook.llm.bpe import (
    encode_texts,
    load_model,
    get_split_regex,
    with_decoded_bytes,
    with_token_ids,
)
from rollbook.llm.vocabularies import (
    BYTE_LEVEL_RANKS,
    SPLIT_PATTERN,
    read_ranks,
    tokenizer_file,
)
from tests.llm.support import (
    PROSE,
    make_documents,
    make_df,
    collect_sorted,
    random_texts,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_CHARS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "▁",
    "'",
]
EDGE_CASE_CHARS += [
    "s",
    "'ll",
    "the",
    "aaa",
    "1",
    "é",
    "ﬁ",
    "Ā",
    "…",
    "中",
    "😀",
    "<unk>",
    "<|endoftext|>",
]


def expected_ids(ranks, texts):
    reference = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [reference.encode_ordinary(text or "") for text in texts]


def encode_to_ids(ranks, texts):
    return encode_texts(
        pa.array(texts), load_model(ranks), ranks, get_split_regex()
    ).to_pylist()


@pytest.mark.parametrize("name", [BYTE_LEVEL_RANKS, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_for_edge_case_texts(name):
    ranks = read_ranks(tokenizer_file(name))
    texts = random_texts(EDGE_CASE_CHARS, 3000, 12)
    assert encode_to_ids(ranks, texts) == expected_ids(ranks, texts)


def test_splitting_matches_tiktoken_for_every_code_point():
    characters = [chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000]
    texts = [
        " ".join(f"a{c}'s  {c}1" for c in characters[n::1000]) for n in range(1000)
    ]
    ranks = read_ranks(tokenizer_file(BYTE_LEVEL_RANKS))
    assert encode_to_ids(ranks, texts) == expected_ids(ranks, texts)


def test_merges_lowest_rank_then_leftmost_and_preserves_known_pre_tokens():
    ranks = {**BYTE_RANKS, b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 300}
    texts = ["abc", "aaa", "xyz", "xyzx"]
    assert encode_to_ids(ranks, texts) == [
        [97, 256],
        [258, 97],
        [300],
        [120, 121, 122, 120],
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        load_model({b"a": 0})


def test_round_trips_null_empty_long_and_duplicate_texts_with_column_name_collisions():
    texts = [
        None,
        "",
        PROSE,
        PROSE,
        PROSE * 20_000,
        "ab" * 50_000,
        "".join(EDGE_CASE_CHARS),
    ]
    ranks_file = tokenizer_file(BYTE_LEVEL_RANKS)
    docs = make_documents(
        texts, token_ids=["x"] * 7, n_tokens=["x"] * 7, decoded=[0] * 7
    )
    result = (
        with_decoded_bytes(with_token_ids(docs, ranks_file), ranks_file)
        .toArrow()
        .sort_by("doc_id")
    )

    ids = expected_ids(read_ranks(ranks_file), texts)
    assert [row.values.to_numpy().tolist() for row in result["token_ids"]] == ids
    assert result["n_tokens"].to_pylist() == list(map(len, ids))
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]


def test_out_of_vocabulary_ids_decode_to_null():
    tokens_df = make_df(
        doc_id=range(5), token_ids=[None, [64], [64, None], [-1], [64, 10**6]]
    )
    rows = collect_sorted(
        with_decoded_bytes(tokens_df, tokenizer_file(BYTE_LEVEL_RANKS))
    )
    assert [row.decoded for row in rows] == [b"", b"a", None, None, None]
