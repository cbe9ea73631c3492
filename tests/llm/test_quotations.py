"""Tests for reconstructing conversations from quoted text. All messages are synthetic."""

from __future__ import annotations

import random
import textwrap
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from rollbook.llm.quotations import link_quotations
from tests.llm.support import PROSE, make_df, random_words
from tests.support import assert_rows, override_settings

START = datetime(2020, 1, 1)

# Each row is (message ID, send time in hours after START, text, expected parent ID).
EMAILS = [
    (
        1,
        0,
        "Shall we meet on Friday? The hall is free\nall afternoon.\n\nBring the maps.",
        None,
    ),
    (
        2,
        1,
        "On Monday, Ann wrote:\r\n> the HALL is\r\n> free all afternoon!\r\n\r\nIt is not.",
        1,
    ),
    (
        3,
        2,
        "Then the cellar.\n\nBo wrote:\n> Ann wrote:\n> > Bring the maps.\n> It is not.",
        2,
    ),
    (4, 3, "> Bring the maps.\nWhich ones?\n> Shall we meet on Friday?\nGladly.", 1),
    # The direct parent is missing, but the nested quote matches an existing message.
    (
        5,
        4,
        "> A text that the archive lacks. Gladly.\n>> Then the cellar.\nToo damp.",
        3,
    ),
    # The parent is the message with the most quoted text; ties go to the later message.
    (6, 5, "> Too damp.\n\n> Which ones?\nBoth.", 4),
    (7, 6, "> Gladly.\n\n> Too damp.\nNeither.", 5),
    # A repeated sentence resolves to its most recent source, on the same day or earlier.
    (10, 10, "Thanks a lot.", None),
    (11, 11, "Thanks a lot.", None),
    (12, 12, "> Thanks a lot.", 11),
    (13, 100, "> Thanks a lot.", 11),
    (14, 101, "Thanks a lot.", None),
    # A message cannot reply to itself or a later one. On timestamp ties, the lower ID is earlier.
    (20, 0, "> Too damp.\n> Said twice.\nSaid twice.", None),
    (21, None, "> Second of two.\nFirst of two.", None),
    (22, None, "> First of two.\nSecond of two.", 21),
    (30, 0, None, None),
    (31, 0, "", None),
    (32, 0, ">\n> ...\n", None),
    (40, 0, f"{PROSE}\n" * 3000 + "The very end.", None),
    (41, 1, "> The very end.\n" + ">" * 5000 + " deep", 40),
    # Quotes truncated mid-sentence or mid-word, and quote markers with no matching source.
    (
        50,
        0,
        "Since the ferry stops running in November, we should take the long road.",
        None,
    ),
    (
        51,
        1,
        "> [...] the ferry stops\n> running in Nov\nOnly on Sundays, as far as I know.",
        50,
    ),
    (
        52,
        2,
        "Try this:\n\n>>> import os\n>>> os.sep\n\n> on Sundays, as far as\nIt works.",
        51,
    ),
    (53, 3, "Cy wrote:\n\n> Words from a lost mail. And more!\nTrue.", None),
]


def messages(rows, **extra_columns):
    ids, hours, texts = zip(*(row[:3] for row in rows), strict=True)
    timestamps = [
        None if hour is None else START + timedelta(hours=hour) for hour in hours
    ]
    authors = pa.nulls(len(ids), pa.string())
    return make_df(
        message_id=ids, sent_at=timestamps, author=authors, text=texts, **extra_columns
    )


@pytest.fixture(scope="module")
def linked():
    conflicting_columns = dict.fromkeys(
        ["turn", "parent_id", "scope", "level"], ["x"] * len(EMAILS)
    )
    result = link_quotations(messages(EMAILS, **conflicting_columns))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    return {row.message_id: row for row in result.collect()}


def test_links_each_message_to_its_quoted_parent(linked):
    assert {n: row.parent_id for n, row in linked.items()} == {
        row[0]: row[3] for row in EMAILS
    }


def test_assigns_turns_in_reply_order_and_strips_quotes(linked):
    thread = [
        (row.turn, row.text)
        for _, row in sorted(linked.items())
        if row.conversation_id == 1
    ]
    assert thread == [
        (0, EMAILS[0][2]),
        (1, "It is not."),
        (2, "Then the cellar."),
        (1, "Which ones?\nGladly."),
        (3, "Too damp."),
        (2, "Both."),
        (4, "Neither."),
    ]
    assert [(linked[n].conversation_id, linked[n].text) for n in (30, 31)] == [
        (30, ""),
        (31, ""),
    ]


def test_unmatched_quotes_are_preserved_or_reported_as_untraced(linked):
    assert {n: (linked[n].text, linked[n].untraced) for n in (5, 51, 52, 53)} == {
        5: ("Too damp.", ["A text that the archive lacks"]),
        51: ("Only on Sundays, as far as I know.", []),
        52: ("Try this:\n\n>>> import os\n>>> os.sep\n\nIt works.", []),
        53: ("True.", ["Words from a lost mail", "And more!"]),
    }


def test_partial_quote_of_at_least_four_words_matches_parent(spark):
    rng = random.Random(7)
    message_words = []
    rows = []
    for message_id in range(80):
        parent = rng.choice([None, *range(message_id)])
        start = rng.randrange(16)
        quote = (
            []
            if parent is None
            else message_words[parent][start : start + rng.randint(4, 9)]
        )
        message_words.append(random_words(rng, 20))
        rows.append(
            (
                message_id,
                message_id,
                f"> {' '.join(quote)}\n{' '.join(message_words[-1])}.",
                parent,
            )
        )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = link_quotations(messages(rows))
        assert_rows(result, "message_id parent_id", [(row[0], row[3]) for row in rows])


def test_reconstructs_random_reply_trees_with_a_long_chain():
    rng = random.Random(1)
    rows, expected = [], []
    for message_id in range(150):
        parent = (
            message_id - 1
            if 0 < message_id < 20
            else rng.choice([None, *range(message_id)])
        )
        text = textwrap.fill(" ".join(random_words(rng, 12)) + ". Best wishes.", 60)
        if parent is not None:
            text += "\n\nSomeone wrote:\n" + textwrap.indent(
                rows[parent][2], "> ", lambda _: True
            )
        root, turn = (message_id, -1) if parent is None else expected[parent][2:]
        rows.append((message_id, message_id * 5, text))
        expected.append((message_id, parent, root, turn + 1))
    result = link_quotations(messages(rows))
    assert_rows(result, "message_id parent_id conversation_id turn", expected)


def test_interleaved_threads_with_a_long_shared_footer_are_not_merged():
    rows = [
        (1, 0, f"See you at five. {PROSE}"),
        (2, 1, f"The invoice is late. {PROSE}"),
        (3, 2, f"> See you at five. {PROSE}\nAgreed."),
        (4, 3, f"> The invoice is late. {PROSE}\nPaid."),
        (5, 4, "> Agreed.\nGood."),
        # Every sentence of message 6 reappears in another message before the reply arrives.
        (6, 5, f"Thanks. {PROSE}"),
        (7, 6, "Thanks."),
        (8, 7, PROSE),
        (9, 8, f"> Thanks. {PROSE}"),
    ]
    replies = link_quotations(messages(rows)).where("parent_id IS NOT NULL")
    expected = [(3, 1, 1), (4, 2, 2), (5, 3, 1), (9, 6, 6)]
    assert_rows(replies, "message_id parent_id conversation_id", expected)


def test_parents_match_brute_force_reference(spark):
    rng = random.Random(5)
    sentences = ["s" * (n % 3) + str(n) for n in range(60)]
    weights = [1 / (n + 1) ** 1.5 for n in range(60)]
    emails = [
        (
            rng.randrange(40),
            n,
            *(rng.choices(sentences, weights, k=k) for k in (4, n % 6)),
        )
        for n in range(300)
    ]
    rows, expected = [], []
    for hour, message_id, body, quote in emails:
        earlier = [other for other in emails if other[:2] < (hour, message_id)]
        seen = {sentence for other in earlier for sentence in other[2]}
        is_traced = quote and sum(len(s) if s in seen else -len(s) for s in quote) >= 0
        scores = [
            (sum(len(s) for s in quote if s in other_body), h, n)
            for h, n, other_body, _ in earlier
        ]
        expected.append((message_id, max(scores)[2] if is_traced else None))
        rows.append((message_id, hour, ". ".join(body) + "\n> " + ". ".join(quote)))

    # Disable AQE coalescing so that a frequent sentence's history spans several partitions.
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(link_quotations(messages(rows)), "message_id parent_id", expected)


def test_handles_scopes_duplicate_ids_and_null_ids():
    rows = [
        (1, 0, "Hello there."),
        (2, 1, "Hello there."),
        (3, 2, "> Hello there.\nGood day."),
        (3, 2, "> Hello there.\nGood day."),
        (1, 3, "> Good day."),
        (None, 4, "> Good day."),
    ]
    result = link_quotations(
        messages(rows, forum=[None, "b", None, None, None, None]), "forum"
    )
    expected = [(1, 1, 0)] * 2 + [(2, 2, 0)] + [(3, 1, 1)] * 2 + [(None, None, 0)]
    assert_rows(result, "message_id conversation_id turn", expected)


def test_empty_input_returns_no_rows():
    assert link_quotations(messages(EMAILS).where("false")).collect() == []
