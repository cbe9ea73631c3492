"""Test BagMinHash and its clusters against an all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import near_duplicates
from rollbook.llm.arrays import mix64
from rollbook.llm.bag_minhash import compute_signatures
from rollbook.llm.bags import Bags, build_shingle_bags
from rollbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_links,
)
from tests.llm.support import PROSE, make_documents, collect_sorted, random_words
from tests.support import assert_rows


def reference_similarities(texts, shingle_size):
    bags = []
    for text in texts:
        words = (text or "").lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1))
        bags.append(Counter(tuple(words[n : n + shingle_size]) for n in starts))
    pairs = combinations(range(len(texts)), 2)
    return {
        (a, b): (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total()
        for b, a in pairs
    }


def reference_classes(links, n_texts):
    cluster_ids = list(range(n_texts))
    for a, b in links:
        low, high = sorted((cluster_ids[a], cluster_ids[b]))
        cluster_ids = [low if label == high else label for label in cluster_ids]
    return cluster_ids


def make_adversarial_corpus():
    rng = random.Random(4)
    base, passage, chain = (random_words(rng, count) for count in (100, 60, 200))
    texts = [chain[start : start + 100] for start in range(0, 100, 9)]
    for _ in range(120):
        edited = list(base)
        for position in rng.sample(range(100), rng.randint(1, 4)):
            edited[position] = rng.choice("ab")
        texts.append(edited)
    texts += [passage + random_words(rng, rng.randint(5, 40)) for _ in range(80)]
    texts += [["la"] * count for count in (1, 4, 5, 44, 54, 68, 200)]
    texts += [random_words(rng, 30, different=2) for _ in range(20)]
    texts = [" ".join(words) for words in texts]
    texts += [None, "", " \n", "Één  TWEE", "één\ttwee", *texts[::25]]
    rng.shuffle(texts)
    return texts


def make_bags(*weights):
    elements = [np.flatnonzero(row) for row in weights]
    return Bags(
        mix64(np.concatenate(elements).astype(np.uint64) + np.uint64(1)),
        np.concatenate(
            [np.array(row)[idx] for row, idx in zip(weights, elements, strict=True)]
        ),
        np.cumsum([0, *map(len, elements)]),
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([5], [7]),
        ([1000, 1, 0], [700, 90, 33]),
        ([1] * 300 + [0] * 100, [0] * 100 + [1] * 300),
        (list(range(1, 60)), list(range(59, 0, -1))),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    size = 8192
    first, second = compute_signatures(make_bags(one, other), size)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    std_error = np.sqrt(similarity * (1 - similarity) / size)
    assert (first == second).mean() == pytest.approx(similarity, abs=4 * std_error)


def test_signatures_are_independent_of_batching():
    texts = [PROSE, None, "la " * 900, "one"]
    batched = compute_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text], pa.string()), 5), 160)
        for text in texts
    ]
    np.testing.assert_array_equal(batched, np.vstack(unbatched))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(crowd=2, block_texts=6),
        SimilarityConfig(threshold=0.5, shingle_words=3),
    ],
    ids=["default", "tiny blocks", "loose"],
)
def test_clusters_and_partners_match_all_pairs_reference(similarity):
    texts = make_adversarial_corpus()
    exact_scores = reference_similarities(texts, similarity.shingle_words)
    similar_pairs = {
        pair: score
        for pair, score in exact_scores.items()
        if score >= similarity.threshold
    }
    cluster_ids = reference_classes(similar_pairs, len(texts))

    rows = collect_sorted(cluster_near_duplicates(make_documents(texts), similarity))
    assert [row.class_id for row in rows] == cluster_ids
    for doc_id, cluster_id, partner_id, score in rows:
        if cluster_ids.count(cluster_id) == 1:
            assert partner_id is score is None
        else:
            assert (
                score == similar_pairs[max(doc_id, partner_id), min(doc_id, partner_id)]
            )


def test_links_are_sparse_exact_and_preserve_clusters():
    texts = make_adversarial_corpus()
    similar_pairs = {
        pair: score
        for pair, score in reference_similarities(texts, 5).items()
        if score >= 0.8
    }
    links = {
        (a, b): score
        for a, b, score in find_near_duplicate_links(make_documents(texts)).collect()
    }
    assert links.items() <= similar_pairs.items() and len(links) < 2 * len(texts)
    assert reference_classes(links, len(texts)) == reference_classes(
        similar_pairs, len(texts)
    )


def test_verification_stays_linear_with_many_near_duplicates_and_shared_passages(
    monkeypatch,
):
    rng = random.Random(5)
    base = random_words(rng, 80)
    passage = random_words(rng, 60)
    texts = [" ".join(base + random_words(rng, 2)) for _ in range(1000)]
    texts += [" ".join(passage + random_words(rng, 15)) for _ in range(1000)]
    original_verify = near_duplicates._verify
    verified_counts = []

    def verify_spy(blocks, *args):
        verified_counts.append(blocks.count())
        assert blocks.groupBy("block").count().where("count > 100").isEmpty()
        return original_verify(blocks, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    clusters_df = cluster_near_duplicates(
        make_documents(texts), SimilarityConfig(block_texts=20)
    )
    assert_rows(
        clusters_df, "doc_id class_id", [(n, 0 if n < 1000 else n) for n in range(2000)]
    )
    assert sum(verified_counts) < 3 * len(texts)


def test_deduplication_handles_null_and_duplicate_ids_long_texts_and_column_collisions(
    monkeypatch,
):
    monkeypatch.setattr(near_duplicates, "MOST_BROADCAST_IDS", 0)
    words = random_words(random.Random(6), 150_000)
    long_text = " ".join(words[:100_000])
    same_prefix = " ".join(words[:50_000] + words[100_000:])
    rows = [
        (5, long_text),
        (-4, f"{long_text} end"),
        (6, same_prefix),
        (7, "x"),
        (7, "x"),
        (8, "x"),
    ]
    rows += [(None, PROSE), (None, PROSE), (9, "z"), (9, "y"), (10, "z")]
    docs = make_documents(
        (text for _, text in rows), doc_id=[doc_id for doc_id, _ in rows]
    )

    deduplicated_df = drop_near_duplicates(
        docs.selectExpr("*", "'n' AS node", "'c' AS class_id")
    )
    expected = [rows[1], rows[2], (7, "x"), (9, "y"), (None, PROSE), (None, PROSE)]
    assert_rows(
        deduplicated_df,
        "doc_id text node class_id",
        [(*row, "n", "c") for row in expected],
    )
