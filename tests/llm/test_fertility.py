"""Test quality rules against a Python reference, synthetic clean and noisy texts, and labels."""

from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from rollbook.llm import vocabularies
from rollbook.llm.fertility import QualityThresholds, filter_by_quality, with_quality
from tests.llm.support import PROSE, make_documents, collect_sorted, random_texts
from tests.support import assert_rows, get_sample_folder

GOOD_SAMPLES = [
    ("en", "Latin", PROSE),
    (
        None,
        "Latin",
        "Tối qua chúng tôi đi dạo rất lâu trong khu phố cổ và nói chuyện về sách.",
    ),
    (
        "en",
        "Cyrillic",
        "Вчера вечером мы долго гуляли по старому городу и говорили о книгах.",
    ),
    (
        "el",
        "Greek",
        "Χθες το βράδυ περπατήσαμε στην παλιά πόλη και μιλήσαμε για τα βιβλία.",
    ),
    (
        "zh",
        "Han",
        "今天 早上 我们 去 市场 买了 新鲜的 蔬菜 和 水果， 然后 回家 一起 做饭。",
    ),
    (
        "hi",
        "Devanagari",
        "कल शाम हम पुराने शहर में देर तक टहलते रहे और किताबों की बात की।",
    ),
    (
        "ka",
        "Other",
        "გუშინ საღამოს ჩვენ დიდხანს ვსეირნობდით ძველ ქალაქში და ვსაუბრობდით წიგნებზე",
    ),
]


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        n + i for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_counts_match_python_reference():
    parts = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " ",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "é😀",
        "#|",
    ]
    at_threshold = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
    texts = [
        *random_texts(parts, 400, 60),
        at_threshold,
        at_threshold.replace(" 7 ", " "),
    ]
    texts.append(PROSE * 20_000)
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    rows = collect_sorted(
        with_quality(make_documents(texts), language_col=None).select(
            "doc_id", *columns
        )
    )
    assert [row[1:] for row in rows] == list(map(reference_counts, texts))


def test_metrics_match_full_text_tokenisation():
    ranks = vocabularies.read_ranks(
        vocabularies.tokenizer_file(vocabularies.BYTE_LEVEL_RANKS)
    )
    bpe_tokenizer = tiktoken.Encoding(
        "t",
        pat_str=vocabularies.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    model_path = vocabularies.tokenizer_file(vocabularies.SENTENCEPIECE_MODEL)
    sp_tokenizer = SentencePieceProcessor(model_file=str(model_path))

    def compute_metrics(text, ids, is_byte_fallback):
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        return (
            (len(text) + 1) / len(ids),
            sum(map(is_byte_fallback, ids)) / len(ids),
            entropy,
        )

    for row in with_quality(
        make_documents(text for *_, text in GOOD_SAMPLES), language_col=None
    ).collect():
        ids = bpe_tokenizer.encode_ordinary(f" {row.text}")
        bpe_metrics = compute_metrics(
            row.text, ids, lambda token: "�" in bpe_tokenizer.decode([token])
        )
        sp_metrics = compute_metrics(
            row.text, sp_tokenizer.encode(row.text), sp_tokenizer.is_byte
        )
        means = [(a + b) / 2 for a, b in zip(bpe_metrics, sp_metrics, strict=True)]
        assert [
            row.chars_per_token,
            row.fallback_share,
            row.token_entropy,
        ] == pytest.approx(means)


def test_keeps_high_quality_text_in_every_script():
    docs = make_documents(
        (text for *_, text in GOOD_SAMPLES), lang=[lang for lang, *_ in GOOD_SAMPLES]
    )
    assert_rows(
        with_quality(docs),
        "script kept",
        [(script, True) for _, script, _ in GOOD_SAMPLES],
    )


def test_rejects_low_quality_text_with_expected_reason():
    rng = random.Random(0)
    noise = [base64.b64encode(rng.randbytes(9)).decode() for _ in range(50)]
    keywords = ["information", "international", "understanding"]
    cases = [
        ("too_short", None),
        ("too_short", " \n"),
        ("repetitive", PROSE + " " + PROSE),
        (
            "byte_fallback",
            " ".join(w + chr(0x1F700 + n) for n, w in enumerate(PROSE.split())),
        ),
        ("short_tokens", " ".join(noise)),
        ("long_tokens", " ".join(rng.sample(keywords * 9, 10))),
        (
            "low_entropy",
            " ".join(f"{word} | | |" for word in dict.fromkeys(PROSE.split())),
        ),
    ]
    docs = make_documents((text for _, text in cases), lang=["en"] * len(cases))
    rows = collect_sorted(with_quality(docs))
    assert [(row.rejected_for, row.kept) for row in rows] == [
        (reason, False) for reason, _ in cases
    ]
    assert (rows[0].n_words, rows[0].chars_per_token) == (0, None)


def test_applies_language_specific_thresholds_and_uses_first_script_on_tie():
    thresholds = {
        "Latin": QualityThresholds(1, 9, 1, 0),
        "Latin/xx": QualityThresholds(8, 9, 1, 0),
    }
    docs = make_documents([PROSE, PROSE, "да ja"], lang=["xx", "yy", None])
    expected = [(0, "Latin", False), (1, "Latin", True), (2, "Latin", False)]
    assert_rows(with_quality(docs, bands=thresholds), "doc_id script kept", expected)


def test_filter_preserves_duplicate_rows_and_colliding_columns():
    docs = make_documents([PROSE, PROSE, None], doc_id=[1, 1, None], lang=["en"] * 3)
    filtered_df = filter_by_quality(
        docs.selectExpr("*", "false AS kept", "'x' AS row", "7 AS n_words")
    )
    assert_rows(filtered_df, "*", [(1, PROSE, "en", False, "x", 7)] * 2)


def test_filter_decisions_agree_with_held_out_labels(spark):
    docs, labels = (
        spark.read.parquet(f"{get_sample_folder('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    quality_df = with_quality(docs.join(labels, "doc_id")).select(
        "base_failed", "kept", "quality"
    )
    pass_rate = (
        quality_df.toPandas().query("not base_failed").groupby("quality").kept.mean()
    )
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.2
