"""Test the factorisation machine against a brute-force pairwise sum and on held-out documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import jobs
from rollbook.llm.classifier import fit_classifier, with_scores
from rollbook.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    _compute_gradient,
)
from rollbook.llm.features import FeatureConfig
from rollbook.llm.tables import read_corpus_table
from tests.llm.support import (
    PROSE,
    make_documents,
    make_df,
    collect_sorted,
    random_words,
    make_source,
)
from tests.support import assert_rows, collect_rows, get_sample_folder

RNG = np.random.default_rng(11)
PARAMETERS = RNG.normal(0, 0.3, (30, 5))
ROWS = SparseRows(
    np.concatenate([RNG.permutation(30)[:size] for size in (1, 7, 30)]),
    RNG.normal(size=38),
    np.array([0, 1, 8, 38]),
)


def held_out_accuracy(scored_df):
    return scored_df.selectExpr("avg(INT(INT(score >= 0.5) = quality))").first()[0]


def test_linear_time_score_matches_pairwise_sum():
    expected = []
    for start, end in zip(ROWS.offsets, ROWS.offsets[1:], strict=False):
        row = list(
            zip(
                PARAMETERS[ROWS.features[start:end]],
                ROWS.values[start:end],
                strict=True,
            )
        )
        log_odds = sum(weights[0] * x for weights, x in row)
        log_odds += sum(
            u[1:] @ v[1:] * x * y for (u, x), (v, y) in combinations(row, 2)
        )
        expected.append(1 / (1 + np.exp(-log_odds)))
    assert FactorisationMachine(PARAMETERS).probabilities(ROWS) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])

    def loss(parameters):
        probs = FactorisationMachine(parameters).probabilities(ROWS)
        return -np.log(np.where(labels, probs, 1 - probs)).sum()

    deltas = np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape) * 1e-6
    expected = [
        (loss(PARAMETERS + delta) - loss(PARAMETERS - delta)) / 2e-6 for delta in deltas
    ]
    assert _compute_gradient(PARAMETERS, ROWS, labels)[1].ravel() == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("partner", ["structure", "metadata"])
def test_pairwise_terms_learn_feature_interactions(partner):
    rng = random.Random(2)
    flags = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(900)]
    texts = [
        ("\n" if partner_flag and partner == "structure" else " ").join(
            random_words(rng, 6, different=30) + ["verse" if is_verse else "prose"] * 3
        )
        for is_verse, partner_flag in flags
    ]
    sites = [partner_flag and partner == "metadata" for _, partner_flag in flags]
    docs = make_documents(texts, site=sites, quality=[int(a == b) for a, b in flags])
    train_df = docs.where("doc_id < 600")
    test_df = docs.where("doc_id >= 600")

    def accuracy(rank):
        classifier = fit_classifier(
            docs, train_df, FeatureConfig(("site",)), TrainingConfig(rank=rank)
        )
        return held_out_accuracy(with_scores(test_df, classifier))

    assert accuracy(rank=8) > 0.97 and accuracy(rank=0) < 0.8


def test_classifies_held_out_documents_from_text_only(spark, tmp_path):
    source = get_sample_folder("sf0.01")
    docs, labels = (
        read_corpus_table(spark, source, name) for name in ("documents", "labels")
    )
    scores = jobs.quality_scores(spark, source)
    assert held_out_accuracy(scores.where("held_out").join(labels, "doc_id")) > 0.95

    flipped_labels = labels.join(scores, "doc_id").selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    masked_docs = docs.selectExpr(
        "doc_id", "text", "'xx' AS lang", "'' AS source"
    ).repartition(3)
    rerun_scores = jobs.quality_scores(
        spark, make_source(tmp_path, documents=masked_docs, labels=flipped_labels)
    )
    assert collect_rows(rerun_scores) == collect_rows(scores)


def test_training_sample_respects_size_limits():
    docs = make_documents([PROSE] * 50, quality=[0, 1] * 25)
    assert fit_classifier(docs, docs, most_examples=20).n_examples == 20
    assert 0 < fit_classifier(docs, docs, most_values=500).n_examples < 10


def test_handles_null_empty_long_and_duplicate_rows_with_column_collisions():
    texts = [
        None,
        "",
        PROSE,
        PROSE,
        "# | " * 300_000,
        "# | " * 300_000 + PROSE * 3000,
        "é😀",
    ]
    docs = make_documents(
        texts, doc_id=[0, 1, 2, 2, 3, 4, None], site=[None] * 6 + ["a"]
    )
    docs = docs.selectExpr(
        "*", "'x' AS score", "7 AS label", "8 AS id", "9 AS metadata"
    )
    labels = make_df(
        doc_id=[0, 0, 2, 2, 3, 4, 4, None, 99], quality=[0, 1, 1, 1, 0, None, 5, 1, 1]
    )

    classifier = fit_classifier(docs, labels, FeatureConfig(("site",)))
    assert classifier.n_examples == 4
    scored_df = with_scores(docs, classifier).fillna({"doc_id": 9})
    null, empty, prose, duplicate, junk, mixed, _ = (
        row.score for row in collect_sorted(scored_df)
    )
    assert null == empty and prose == duplicate and 0 <= junk < mixed < prose <= 1
    assert_rows(scored_df, "label id metadata", [(7, 8, 9)] * 7)


def test_empty_training_set_gives_neutral_score():
    docs = make_documents([PROSE], quality=pa.array([None], pa.int32()))
    classifier = fit_classifier(docs, docs)
    assert_rows(with_scores(docs, classifier), "score", [(0.5,)])
    assert_rows(with_scores(docs.where("false"), classifier), "score", [])
