"""Tests for trie-based URL filtering, checked against brute-force rule matching."""

from __future__ import annotations

import random

import pytest

from rollbook.llm.url_filters import ALLOW, BLOCK, with_url_verdicts
from tests.llm.support import make_df
from tests.support import assert_rows


@pytest.mark.parametrize("nodes_per_trie", [10**6, 150])
def test_longest_rule_matches_brute_force_reference(nodes_per_trie):
    rng = random.Random(9)

    def random_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("x/y", k=rng.randint(0, max_parts)))

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_and_path(3)) for _ in range(60)]
    pages = make_df(
        url=[
            "https://" + "".join(random_host_and_path(5)) + "?q=/x#y"
            for _ in range(500)
        ]
    )
    entries = [(verdict, host + path) for verdict, host, path in rules]

    for row in with_url_verdicts(
        pages, entries, nodes_per_trie=nodes_per_trie
    ).collect():
        matching_rules = [
            (len(host + path), verdict, host + path)
            for verdict, host, path in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(matching_rules, default=(0, ALLOW, None))[
            1:
        ]


def test_handles_edge_case_urls_duplicate_rows_and_column_conflicts():
    entries = [
        (ALLOW, "org/"),
        (ALLOW, "Bad.org/"),
        (BLOCK, "bad.org/"),
        (ALLOW, "net"),
    ]
    long_url_parts = "a." * 50_000 + "org", "/x" * 50_000
    cases = [
        (None, "", "", None, "unknown"),
        ("", "", "", None, "unknown"),
        ("bad.org/", "", "", None, "unknown"),
        ("HTTP://É.BAD.org/Path?u=http://b/", "É.bad.org", "/Path", "bad.org/", BLOCK),
        ("http://notbad.org/", "notbad.org", "/", "org/", ALLOW),
        ("http://bad.org#/", "bad.org", "", None, "unknown"),
        ("http://x.net", "x.net", "", "net", ALLOW),
        ("http://x.net", "x.net", "", "net", ALLOW),
        ("http://me@bad.org.:80/", "me@bad.org.:80", "/", None, BLOCK),
        ("ftp://" + "".join(long_url_parts), *long_url_parts, "org/", ALLOW),
    ]
    pages = make_df(url=[case[0] for case in cases]).selectExpr(
        "*", "1 AS host", "2 AS rule"
    )
    result = with_url_verdicts(pages, entries, default="unknown")
    assert_rows(result, "url host path rule verdict", cases)


def test_empty_rules_allow_all_and_invalid_verdict_raises():
    pages = make_df(url=["http://example.org/"])
    assert_rows(with_url_verdicts(pages, []), "rule verdict", [(None, ALLOW)])
    with pytest.raises(ValueError, match="not a verdict"):
        with_url_verdicts(pages, [("deny", "org/")])
