"""Quality classifier: fit a factorisation machine on labelled documents and score the corpus.

The pairwise terms capture interactions between word, structure and metadata features. For example,
a high symbol count signals low quality in prose but not in source code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.batches import make_batch_udf
from rollbook.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from rollbook.llm.features import FeatureConfig
from rollbook.sources.workspace import stage

MAX_EXAMPLES = 20_000
MAX_VALUES = 8_000_000


@dataclass(frozen=True)
class Classifier:
    """A fitted factorisation machine and the feature config used to train it."""

    features: FeatureConfig
    machine: FactorisationMachine
    n_examples: int


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    feature_config: FeatureConfig = FeatureConfig(),
    training_config: TrainingConfig = TrainingConfig(),
    most_examples: int = MAX_EXAMPLES,
    most_values: int = MAX_VALUES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Classifier:
    """Fit a classifier on a random sample of the documents labelled 0 or 1, joined by id.

    The sample is capped at ``most_examples`` whole documents and ``most_values`` eight-byte feature
    values in total, which bounds the data broadcast and collected. Sampling is hash-based, so row
    order and task retries do not affect the result.

    Other label values, null ids and unmatched labels are ignored. Rows are deduplicated, and a
    document with both labels yields one example per label. With no examples, every score is 0.5.
    """
    texts = docs.select(
        docs[id_col].alias("id"), *_get_input_columns(docs, feature_config, text_col)
    )
    doc_labels = labels.select(
        labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")
    )
    sampled_labels = (
        doc_labels.where("label IN (0, 1)")
        .distinct()
        .join(texts.select("id").distinct(), "id", "semi")
        .orderBy(F.xxhash64("id", F.lit(training_config.seed)), "id", "label")
        .limit(most_examples)
    )

    def extract_features(*inputs: pa.Array) -> pa.StructArray:
        rows = feature_config.of(*inputs)
        fields = [pa.ListArray.from_arrays(rows.offsets, flat) for flat in rows[:2]]
        return pa.StructArray.from_arrays(fields, ["features", "values"])

    features_udf = make_batch_udf(
        extract_features, "features ARRAY<INT>, values ARRAY<FLOAT>"
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").select(
        F.xxhash64("id", "label", "text", "metadata").alias("ticket"),
        "label",
        features_udf("text", "metadata").alias("row"),
    )
    examples = stage(examples.selectExpr("ticket", "label", "row.*"), "examples")
    rows, targets = _collect_bounded_sample(examples, most_examples, most_values)
    model = FactorisationMachine.fit(
        rows, targets, len(feature_config), training_config
    )
    return Classifier(feature_config, model, len(targets))


def with_scores(
    docs: DataFrame, classifier: Classifier, text_col: str = "text"
) -> DataFrame:
    """Add each document's predicted probability of label 1 as ``score``, without a shuffle.

    Texts are never truncated. Null text is treated as empty, and null metadata is its own category.
    Duplicate rows get equal scores, an existing ``score`` column is replaced, and empty input
    produces empty output. The broadcast size depends only on the bucket counts and the
    factorisation rank.
    """
    feature_config = classifier.features
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        classifier.machine.parameters
    )

    def score_batch(*inputs: pa.Array) -> pa.Array:
        return pa.array(
            FactorisationMachine(broadcast_params.value).probabilities(
                feature_config.of(*inputs)
            )
        )

    inputs = _get_input_columns(docs, feature_config, text_col)
    return docs.withColumn("score", make_batch_udf(score_batch, "DOUBLE")(*inputs))


def _get_input_columns(
    docs: DataFrame, feature_config: FeatureConfig, text_col: str
) -> tuple[Column, Column]:
    hashes = (
        F.xxhash64(F.lit(name), docs[name].cast("string"))
        for name in feature_config.metadata
    )
    metadata = F.array(*hashes).cast("ARRAY<BIGINT>")
    return docs[text_col].cast("string").alias("text"), metadata.alias("metadata")


def _collect_bounded_sample(
    examples: DataFrame, most_examples: int, most_values: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect feature rows and labels in ``ticket`` hash order, stopping at either size limit."""
    sizes = examples.selectExpr("ticket", "size(features) AS size").distinct()
    sizes = sizes.orderBy("ticket").limit(most_examples).toArrow()
    sampled_hashes = sizes["ticket"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= most_values
    ]
    is_sampled = (
        F.col("ticket") <= int(sampled_hashes[-1])
        if len(sampled_hashes)
        else F.lit(False)
    )
    sample = (
        examples.where(is_sampled)
        .dropDuplicates(["ticket"])
        .toArrow()
        .sort_by("ticket")
    )
    features, values = (
        sample[name].combine_chunks() for name in ("features", "values")
    )
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    rows = SparseRows(
        features.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    return rows, sample["label"].to_numpy()
