"""Test suffix arrays and benchmark matching against brute-force search. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.decontamination import remove_contaminated, with_benchmark_matches
from rollbook.llm.suffix_arrays import SuffixArray
from tests.llm.support import (
    PROSE,
    make_documents,
    make_df,
    collect_sorted,
    random_words,
)
from tests.support import assert_rows


def reference_matches(doc, items, min_words):
    matches = []
    for item_id, item in enumerate(items):
        last_end = 0
        for start in range(len(doc)):
            lengths = [
                common_prefix_length(doc[start:], item[offset:])
                for offset in range(len(item))
            ]
            length = max(lengths, default=0)
            if (
                length >= min(max(len(item), 1), min_words)
                and start + length > last_end
            ):
                matches.append((start, length, str(item_id), lengths.index(length)))
                last_end = start + length
    return sorted(matches)


def common_prefix_length(left, right):
    mismatches = (
        n for n, (a, b) in enumerate(zip(left, right, strict=False)) if a != b
    )
    return next(mismatches, min(len(left), len(right)))


@given(st.lists(st.integers(0, 2), max_size=200), st.sampled_from([3, 2**30]))
def test_suffixes_are_sorted(codes, sentinel):
    text = [*codes, sentinel]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert SuffixArray(np.array(text, np.int32)).suffixes.tolist() == expected


@given(
    st.lists(st.integers(0, 2), max_size=80),
    st.lists(st.lists(st.integers(-1, 2), min_size=1, max_size=7), max_size=10),
    st.sampled_from([3, 2**15 - 1, 2**20, 2**31 - 2]),
)
def test_search_finds_all_occurrences_for_any_alphabet_size(codes, items, sentinel):
    text = [*codes, sentinel]
    suffix_array = SuffixArray(np.array(text, np.int32))
    query = np.array([code for item in items for code in (*item, -1)], np.int32)
    lengths = np.array(list(map(len, items)), np.int64)
    ranges = suffix_array.search(query, np.cumsum(lengths + 1) - lengths - 1, lengths)
    for item, low, high in zip(items, *ranges, strict=True):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(item)] == item
        ]
        assert sorted(suffix_array.suffixes[low:high]) == expected


@pytest.mark.parametrize(
    "division",
    [
        {},
        {"shard_bytes": 200, "block_bytes": 300},
        {"block_bytes": 60, "blocks_per_pass": 5},
    ],
    ids=["whole", "shards and blocks", "several passes"],
)
def test_matches_agree_with_brute_force(division):
    rng = random.Random(7)
    docs = [random_words(rng, rng.randrange(40), 3) for _ in range(80)] + [["w0"] * 30]
    items = [random_words(rng, count, 3) for count in range(16)] + [
        ["w0"] * 9,
        ["absent"],
    ]
    benchmark = make_df(item_id=range(len(items)), text=map(" ".join, items))

    matches_df = with_benchmark_matches(
        make_documents(map(" ".join, docs)), benchmark, least_words=5, **division
    )
    for doc, row in zip(docs, collect_sorted(matches_df), strict=True):
        expected = reference_matches(doc, items, 5)
        assert list(map(tuple, row.matches)) == expected
        assert row.n_words == len(doc)
        assert row.n_hit == len({m[0] + n for m in expected for n in range(m[1])})
        assert row.longest_match == max((m[1] for m in expected), default=0)


def test_blocks_in_same_pass_share_arrays_without_duplicating_documents():
    benchmark = make_df(
        item_id=range(6), text=[f"{PROSE} {item_id}" for item_id in range(6)]
    )
    matches_df = with_benchmark_matches(
        make_documents([PROSE]), benchmark, block_bytes=2 * len(PROSE)
    )
    assert matches_df.inputFiles() == []
    assert (
        matches_df._jdf.queryExecution().executedPlan().toString().count("in_pieces(")
        == 1
    )
    assert [match.item_id for match in matches_df.first().matches] == list("012345")


def test_ten_word_match_ignores_ascii_case_and_punctuation():
    words = PROSE.split()
    texts = [
        "x " + "_\n".join(words[3:13]).upper(),
        " ".join(words[3:12]),
        "CAFÉ",
        "(Café)",
    ]
    matches_df = with_benchmark_matches(
        make_documents(texts), make_df(item_id=[8, 9], text=[PROSE, "café"])
    )
    matches = [list(map(tuple, row.matches)) for row in collect_sorted(matches_df)]
    assert matches == [[(1, 10, "8", 3)], [], [], [(0, 1, "9", 0)]]


def test_long_and_repetitive_texts_match_in_full():
    long_text = " ".join(random_words(random.Random(8), 100_000))
    benchmark = make_df(item_id=[0, 1], text=[long_text, "la " * 2000])
    matches_df = with_benchmark_matches(
        make_documents([f"x {long_text} y", "la " * 50_000]), benchmark
    )
    assert_rows(matches_df, "n_hit longest_match", [(100_000, 100_000), (50_000, 2000)])


def test_removal_handles_nulls_duplicates_and_column_collisions():
    docs = make_documents(
        [None, "", "a b", "c", "d", "d", "a", "b"], doc_id=[0, 1, 2, 3, 4, 4, None, 6]
    )
    docs = docs.selectExpr("*", "'m' AS matches", "'r' AS row")
    benchmark = make_df(item_id=[1, 1, None, 2, 3], text=["a b", "a b", "c", None, "?"])

    expected = [(doc_id, "m", "r") for doc_id in (0, 1, 4, 4, None, 6)]
    assert_rows(remove_contaminated(docs, benchmark), "doc_id matches row", expected)
    assert remove_contaminated(docs, benchmark.where("false")).count() == 8
