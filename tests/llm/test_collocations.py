"""Test phrase mining against brute-force n-gram counts. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rollbook.llm import phrases
from rollbook.llm.collocations import mine_collocations, score_phrases
from rollbook.llm.phrases import MiningConfig, mine_frequent_phrases
from tests.llm.support import make_documents, make_df, random_texts, random_words
from tests.support import assert_rows, override_settings

PARTS = [
    "a ",
    "A\t",
    "b  ",
    "É ",
    "é ",
    "😀 ",
    "￿ ",
    "New York ",
    "ad hoc rule ",
    "x\xa0",
    "\0",
]
TEXTS = [
    *random_texts([*PARTS, *".,;:!?\n\v\f\r", *(f"w{n} " for n in range(25))], 900, 60),
    *(None, "", "...", "la " * 200_000 + "very last words", *["very last words"] * 9),
]
LANGUAGES = [["en", "de", None][n % 3] for n in range(900)] + ["und"] * 13


def reference_counts(max_words):
    counts = Counter()
    for lang, text in zip(LANGUAGES, TEXTS, strict=True):
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", clause)
            counts[lang or "und", ()] += len(words)
            for length in range(1, max_words + 1):
                ngrams = zip(*(words[shift:] for shift in range(length)), strict=False)
                counts.update((lang or "und", ngram) for ngram in ngrams)
    return counts


def reference_ranking(lang, top_k):
    counts = {
        words: n
        for (phrase_lang, words), n in reference_counts(3).items()
        if phrase_lang == lang and n >= 10
    }
    rows = []
    for words, count in counts.items():
        extension_counts = [
            n
            for ngram, n in counts.items()
            if len(ngram) == 3 and words in (ngram[:2], ngram[1:])
        ]
        if len(words) > 1 and all(2 * n < count for n in extension_counts):
            split_counts = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            splits = (
                (10**6 * count * count // (pair[0] * pair[1]), k, pair)
                for k, pair in enumerate(split_counts)
            )
            score, _, part_counts = min(splits)
            rows.append((" ".join(words), count, *part_counts, counts[()], score))
    rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [(lang, rank, *row) for rank, row in enumerate(rows[:top_k], 1)]


@pytest.mark.parametrize(
    ("mining", "n_passes"),
    [
        (MiningConfig(sample_share=1), [1]),
        (MiningConfig(), [2, 3]),
        (MiningConfig(most_words=5, sample_share=0), [5]),
        (MiningConfig(least_count=2, most_filter_words=1), [1, 2, 3]),
    ],
    ids=["closed at once", "default", "no proposals", "full filter"],
)
def test_counts_are_exact_regardless_of_sampled_candidates(
    monkeypatch, mining, n_passes
):
    original_counted, passes = phrases._counted, []

    def counted_spy(texts, filters, *args):
        passes.append(len(filters))
        return original_counted(texts, filters, *args)

    monkeypatch.setattr(phrases, "_counted", counted_spy)
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in reference_counts(mining.most_words).items()
        if n >= mining.least_count
    ]
    assert_rows(
        mine_frequent_phrases(make_documents(TEXTS, lang=LANGUAGES), mining),
        "*",
        expected,
    )
    assert passes[-1] in n_passes


def test_skips_phrases_beyond_negative_border():
    rare_words = random_words(random.Random(1), 50)
    texts = make_df(text=[" ".join(["a b", *rare_words])], lang=["en"])
    candidate_filter = phrases._build_bloom_filter(
        make_df(phrase=["a", "b"], lang=["en"] * 2), MiningConfig()
    )
    expected = ["", "a", "b", "a b", *rare_words]
    assert_rows(
        phrases._counted(texts, [candidate_filter], 3, 1, 4), "phrase", zip(expected)
    )


def test_ranking_matches_reference_with_edge_cases_and_repartitioned_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(phrases, "_FAN_OUT", 3)
    monkeypatch.setattr(phrases, "_BYTES_PER_BUCKET", 50_000)
    docs = make_documents(TEXTS, lang=LANGUAGES).selectExpr(
        "*", "1 AS phrase", "2 AS n", "3 AS rank"
    )
    expected = [
        row for lang in ("en", "de", "und") for row in reference_ranking(lang, 12)
    ]
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows(mine_collocations(docs, per_language=12), "*", expected)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split():
    base = 10**15 + 1
    counts = {
        "x": base + 1,
        "y": 9 * base,
        "z": base,
        "x y": 3 * base + 1,
        "y z": 3 * base,
        "x y z": base,
    }
    counts |= {"p": base, "q": base + 1, "p q": base}
    lengths = [len(phrase.split()) for phrase in counts]
    counts_df = make_df(
        lang=["en"] * len(counts),
        phrase=list(counts),
        n_words=lengths,
        n=list(counts.values()),
    )
    scored_df = score_phrases(counts_df).where("score > 300000 AND a < 2E15")
    expected = [
        ("x y z", base + 1, 3 * base, 333_333),
        ("p q", base, base + 1, 999_999),
    ]
    assert_rows(scored_df, "phrase l r score", expected)
