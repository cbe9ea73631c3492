"""Tests for sanitising PII and risky terms. All people, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from rollbook.llm import disclosure, jobs, sanitisation
from rollbook.llm.disclosure import DisclosureConfig
from rollbook.llm.identifiers import find_identifiers
from rollbook.llm.sanitisation import (
    SanitisationPolicy,
    score_corpus_disclosures,
    with_sanitised_text,
)
from rollbook.llm.terms import COMMON_GENERALISATIONS, build_term_table, extract_terms
from tests.llm.support import (
    PROSE,
    make_documents,
    collect_sorted,
    random_texts,
    random_words,
    make_source,
)
from tests.support import (
    assert_rows,
    collect_rows,
    override_settings,
    get_shuffle_row_counts,
)


def reference_identifiers(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(digits):
        return (
            sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]


def test_identifiers_match_regex_reference():
    parts = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".1",
        ".255",
        ".256",
        "0",
        "4242",
        "4242 ",
        "-",
        "+1",
        " ",
    ]
    kind_counts = Counter()
    for text in random_texts([*parts, "(", ")", "😀", "٣", "42424242"], 30_000, 12):
        spans = [span[:3] for span in find_identifiers(text)]
        assert spans == reference_identifiers(text), text
        kind_counts.update(kind for kind, *_ in spans)
    assert len(kind_counts) == 4 and min(kind_counts.values()) > 10


def test_scans_long_character_runs_in_linear_time():
    text = "a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1 ann@example.org"
    assert [span.kind for span in find_identifiers(text)] == ["email"]


def test_batch_term_extraction_matches_per_text_extraction():
    texts = random_texts(
        ["a", "É", "İ", "_", " ", "—", "19", "٣", "Harpist", ".", "😀"], 500, 9
    )
    table = build_term_table(pa.array([*texts, None]), COMMON_GENERALISATIONS)
    actual = Counter()
    actual.update(
        zip(table.text_numbers, table.terms.take(table.codes).to_pylist(), strict=True)
    )
    terms_per_text = (extract_terms(text, COMMON_GENERALISATIONS) for text in texts)
    assert actual == Counter(
        (n, term) for n, terms in enumerate(terms_per_text) for term in terms
    )


def reference_risks(texts, alpha):
    """Return each risky term's maximum disclosure, in bits, over the entities it puts at risk."""
    word_sets = [set(text.split()) for text in texts]
    max_bits = {}
    addresses = {word for words in word_sets for word in words if "@" in word}
    for term in set.union(*word_sets) - addresses:
        term_texts = [
            text for text, words in zip(texts, word_sets, strict=True) if term in words
        ]
        for address in addresses:
            parent_rate = estimate = 1
            for entity in ("@", address[address.index("@") :], address):
                base_rate = sum(entity in text for text in texts) / len(texts)
                if not (
                    joint_counts := Counter(
                        text for text in term_texts if entity in text
                    )
                ):
                    break
                discount = max(joint_counts.values()) - 0.25
                prior = estimate * base_rate / parent_rate
                estimate = (joint_counts.total() - discount + 2 * prior) / (
                    len(term_texts) - discount + 2
                )
                disclosed_bits = math.log2(estimate / base_rate)
                parent_rate = base_rate
                if disclosed_bits >= -math.log2(base_rate) / alpha:
                    max_bits[term] = max(max_bits.get(term, 0), disclosed_bits)
    return max_bits


@pytest.mark.parametrize("alpha", [1.1, 2])
def test_disclosure_scores_match_brute_force_reference(alpha):
    rng, texts = random.Random(10), []
    for _ in range(300):
        person = int(rng.expovariate(0.1))
        words = random_words(rng, 6, different=150)
        words += [f"p{person}@d{person % 5}.example"] * (
            has_email := rng.random() < 0.5
        )
        words += [f"job{person}"] * (rng.random() < (0.7 if has_email else person / 90))
        texts += [" ".join(words)] * rng.choice([1, 1, 3])

    risky_df = score_corpus_disclosures(
        make_documents(texts), SanitisationPolicy(DisclosureConfig(alpha))
    ).where("is_risky")
    actual = dict(risky_df.groupBy("term").max("disclosed_bits").collect())
    assert actual and actual == pytest.approx(reference_risks(texts, alpha))


def test_single_occurrence_emails_are_protected_at_domain_level(spark, tmp_path):
    staff = [
        f"An oncologist at Quillby since 1987, p{n}@clinic.example" for n in range(9)
    ]
    clean = [
        f"An able nurse at work since {1980 + n % 7}, note n{n}" for n in range(200)
    ]
    coincidental = ["An aardvark at 192.0.2.7", "An aardvark at home"]
    source = make_source(
        tmp_path, documents=make_documents(staff + clean + coincidental)
    )

    rows = collect_sorted(jobs.personal_data_findings(spark, source))
    redacted = ["An clinician at [REMOVED] since 198x, [EMAIL]"] * 9
    assert [row.sanitised for row in rows] == [
        *redacted,
        *clean,
        "An aardvark at [IP]",
        coincidental[1],
    ]
    assert rows[0].spans == "email:37:54,term:3:13,term:17:24,term:31:35"


def test_near_duplicate_address_lists_keep_row_counts_linear(monkeypatch):
    address_list = " ".join(f"name{n} p{n}@d{n}.example" for n in range(1500))
    docs = make_documents(
        [f"{address_list} {word}" for word in "abc"] + ["a b c"] * 100
    )
    original_stage, row_counts = disclosure.stage, []

    def stage_and_count(df, name):
        staged_df = original_stage(df, name)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(disclosure, "stage", stage_and_count)
    scored = score_corpus_disclosures(docs).collect()
    assert len({row.term for row in scored if row.is_risky}) == 1500
    assert max(len(scored), *row_counts) < 10_000


@pytest.mark.parametrize("filter_words", [1, 1 << 18])
def test_safe_terms_cooccurring_with_emails_are_filtered_before_shuffle(
    spark, monkeypatch, filter_words
):
    common_text = " ".join(f"word{n}" for n in range(100))
    pii_texts = [f"{common_text} name{n} p{n}@d{n % 3}.example" for n in range(60)]
    texts = [
        *pii_texts,
        *pii_texts[:5],
        *[common_text] * 600,
        None,
        "",
        "ann@example.org",
    ]
    docs = make_documents(texts, doc_id=[n % 7 or None for n in range(len(texts))])
    broadcast_rows = collect_rows(score_corpus_disclosures(docs))
    original_stage = disclosure.stage
    shuffle_counts = [0]

    def stage_and_record_shuffles(df, name):
        shuffle_counts.extend(get_shuffle_row_counts(df))
        return original_stage(df, name)

    monkeypatch.setattr(disclosure, "stage", stage_and_record_shuffles)
    monkeypatch.setattr(disclosure, "_FILTER_WORDS", filter_words, raising=False)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            broadcast_rows
            and collect_rows(score_corpus_disclosures(docs)) == broadcast_rows
        )
    # A saturated filter passes every term, but the join still removes the false positives.
    assert filter_words == 1 or max(shuffle_counts) < 1000


def test_partial_counts_cluster_similar_rows_within_a_partition():
    docs = make_documents(
        ["pear fig", None, "apple fig pear", "", "kiwi plum fig"]
    ).coalesce(1)
    counts = sanitisation._partial_frequencies(
        docs.select("text"), SanitisationPolicy()
    ).collect()
    assert counts == [("kiwi", 1), ("plum", 1), ("apple", 1), ("pear", 2), ("fig", 3)]


def test_risky_terms_are_generalised_until_safe_or_removed():
    texts = [f"The Harpist of Quillby, ann@example.org, note {word}" for word in "abc"]
    texts += [f"The note of a musician {word}" for word in "defghi"]
    # Exact duplicates of one text are not evidence that its terms are risky.
    texts += ["Zebras graze at 192.0.2.7"] * 3
    policy = SanitisationPolicy(
        broader={"harpist": "plucker", "plucker": "musician", "musician": "musician"}
    )

    rows = collect_sorted(with_sanitised_text(make_documents(texts), policy))
    assert rows[0].sanitised == "The musician of [REMOVED], [EMAIL], note a"
    spans = [span[:3] for span in rows[0].personal_spans]
    assert spans == [("email", 24, 39), ("term", 4, 11), ("term", 15, 22)]
    assert [row.sanitised for row in rows[3:]] == texts[3:9] + [
        "Zebras graze at [IP]"
    ] * 3


@pytest.mark.parametrize(
    ("policy", "in_memory", "name"),
    [
        (SanitisationPolicy(), 1, "[REMOVED]"),
        (SanitisationPolicy(), 0, "[REMOVED]"),
        (SanitisationPolicy(everywhere=False), 1, "Quillby"),
    ],
)
def test_policy_controls_redaction_in_texts_without_identifiers(
    monkeypatch, policy, in_memory, name
):
    monkeypatch.setattr(sanitisation, "TERMS_IN_MEMORY", in_memory)
    clean = [f"note {number}" for number in range(1000)]
    texts = [f"Quillby ann@example.org {word}" for word in "abcde"]
    texts += ["Ask Quillby", "Quillby left"]

    rows = collect_sorted(with_sanitised_text(make_documents(texts + clean), policy))
    expected = ["[REMOVED] [EMAIL] e", f"Ask {name}", f"{name} left", *clean]
    assert [row.sanitised for row in rows[4:]] == expected


def test_redacts_correlated_terms_even_where_protected_term_is_absent():
    texts = [f"has gout takes colchicine {word}" for word in "abcd"] + [
        "takes colchicine"
    ]
    texts += [f"has pain takes rest {number}" for number in range(40)]
    policy = SanitisationPolicy(
        DisclosureConfig(1.4), terms=frozenset({"gout"}), broader={"gout": "pain"}
    )

    sanitised = [
        row.sanitised
        for row in collect_sorted(with_sanitised_text(make_documents(texts), policy))
    ]
    assert sanitised[3:] == [
        "has pain takes [REMOVED] d",
        "takes [REMOVED]",
        *texts[5:],
    ]


def test_handles_edge_case_texts_duplicate_rows_and_column_conflicts():
    cases = [
        (None, None, None),
        (1, "", ""),
        (2, "é 192.0.2.1@example.org!", "é [EMAIL]!"),
        (2, "é 192.0.2.1@example.org!", "é [EMAIL]!"),
        (3, PROSE * 3000 + " +1 (202) 555-0100", PROSE * 3000 + " [PHONE]"),
    ]
    docs = make_documents(
        (case[1] for case in cases), doc_id=[case[0] for case in cases]
    )
    docs = docs.selectExpr("*", "1 AS sanitised", "2 AS row", "3 AS risky")
    expected = [(*case, 2, 3) for case in cases]
    assert_rows(with_sanitised_text(docs), "doc_id text sanitised row risky", expected)
