"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

1. Compute a BagMinHash signature per text. Texts with identical bags share one representative.
2. Bucket the texts by each band of their signature (LSH banding) to generate candidates.
3. Materialize the candidates' bags once, and verify buckets by exact similarity in blocks of
   bounded size. A block emits one link per text that it merges, never all matching pairs.
4. Handle hot buckets, which may not fit in one block, in two passes. The first compares texts in
   random blocks, clustering true duplicates at linear cost. The second compares each remaining
   text with all others, unless it shares too few shingles with other clusters to match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import mix64, hash_windows
from rollbook.llm.bag_minhash import compute_signatures
from rollbook.llm.bags import (
    FLOAT_TOLERANCE,
    decode_set_items,
    build_shingle_bags,
    find_spanning_links,
)
from rollbook.llm.batches import make_batch_udf, map_rows, make_row_udf
from rollbook.llm.rows import join_lookup
from rollbook.operators.components import components_by_leaf_pruning
from rollbook.operators.joins import join_group_totals
from rollbook.session import run_concurrently
from rollbook.sources.workspace import stage

# Broadcast id lists up to this size to avoid shuffling the texts in a join.
MOST_BROADCAST_IDS = 2_000_000

_SKETCH_SCHEMA = (
    "fingerprint STRUCT<a: BIGINT, b: BIGINT>, size BIGINT, buckets ARRAY<BIGINT>"
)
_LINK_SCHEMA = "a BIGINT, b BIGINT, similarity DOUBLE, joined BIGINT, lowest BIGINT"
_PRUNING_THRESHOLD_BLOCKS = 4
_TEXTS_PER_SKETCH = 400
# Most clusters have two or three members, so a hundred is already an outlier within a task.
_HUB_DEGREE_THRESHOLD = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and partitioning settings for near-duplicate detection.

    The signature is split into the widest bands that keep the false negative rate for a pair at the
    threshold within ``miss_chance``; more similar pairs are missed far less often. The last three
    fields only affect partitioning. A bucket with more than ``crowd`` texts is considered hot, and
    a block holds about ``block_shingles`` shingles or ``block_texts`` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    signature_size: int = 160
    miss_chance: float = 1e-5
    crowd: int = 8
    block_shingles: int = 500_000
    block_texts: int = 200

    @property
    def band_width(self) -> int:
        """The number of signature components per band: 5 by default."""
        widths = range(self.signature_size, 1, -1)
        miss_rates = (
            (w, (1 - self.threshold**w) ** (self.signature_size // w)) for w in widths
        )
        return next(
            (width for width, rate in miss_rates if rate <= self.miss_chance), 1
        )

    @property
    def bands(self) -> int:
        """The number of bands: 32 by default."""
        return self.signature_size // self.band_width

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's 128-bit bag fingerprint, shingle count, and LSH bucket per band."""
        if len(texts) > _TEXTS_PER_SKETCH:
            middle = len(texts) // 2
            return pa.concat_arrays(
                [self.sketch(texts[:middle]), self.sketch(texts[middle:])]
            )
        bags = build_shingle_bags(texts, self.shingle_words)
        size = self.bands * self.band_width
        salted = compute_signatures(bags, size) + (
            np.arange(size, dtype=np.uint64) << np.uint64(32)
        )
        buckets = hash_windows(mix64(salted.ravel()), self.band_width)[
            :: self.band_width
        ]
        weighted = mix64(bags.elements + bags.weights.view(np.uint64))
        halves = [
            bags.totals(half).view(np.int64) for half in (weighted, mix64(weighted))
        ]
        offsets = np.arange(len(texts) + 1) * self.bands
        fields = [
            pa.StructArray.from_arrays(halves, ["a", "b"]),
            bags.totals(bags.weights),
            pa.ListArray.from_arrays(offsets, buckets.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "size", "buckets"])

    def bags(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's shingle bag, serialized for storage and verification."""
        return build_shingle_bags(texts, self.shingle_words).as_sets()


class _SearchResult(NamedTuple):
    """Per-row sketches, verified links, and the ``component`` of each non-root ``node``."""

    sketches: DataFrame
    links: DataFrame
    classes: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id and ``class_id``, the minimum id in its connected component.

    ``partner_id`` and ``similarity`` describe its most similar link, with ties broken by lowest id.
    Both are null for a document with no links.

    Text is split on ASCII whitespace and compared in lowercase. The threshold is inclusive. Texts
    shorter than a shingle require an exact match, and null and empty texts form one cluster. Texts
    are never truncated. Rows with the same id are treated as one document with the links of all
    its texts, and a row with a null id has a null ``class_id``. Other columns are ignored, and
    empty input returns no rows.
    """
    sketches, links, clusters = _run_similarity_search(
        _select_texts(docs, id_col, text_col), similarity
    )
    best_links = (
        links.selectExpr(
            "stack(2, a, b, b, a) AS (node, partner_id)", "-similarity AS distance"
        )
        .groupBy("node")
        .agg(F.expr("min(struct(distance, partner_id)) AS link"))
    )
    members = _with_class_ids(sketches.select("node"), clusters).join(
        best_links, "node", "left"
    )
    link_cols = F.col("link.partner_id"), F.expr("-link.distance AS similarity")
    return members.select(F.col("node").alias(id_col), "class_id", *link_cols)


def find_near_duplicate_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the verified links used by ``cluster_near_duplicates``, a few per cluster member.

    Each link has the ids ``a`` and ``b``, the higher first, and their exact ``similarity``.
    """
    return _run_similarity_search(
        _select_texts(docs, id_col, text_col), similarity
    ).links.distinct()


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the lowest-id row, unchanged, of each cluster found by ``cluster_near_duplicates``.

    Ties on id are broken by the smallest text, then by the smallest JSON representation. All rows
    with a null id are kept.
    """
    sketches, _, clusters = _run_similarity_search(
        _select_texts(docs, id_col, text_col), similarity
    )
    duplicate_ids = _broadcast_if_small(clusters.select("node"))
    deduplicated = docs.join(
        duplicate_ids, docs[id_col] == duplicate_ids.node, "left_anti"
    )
    if (
        sketches.groupBy("node")
        .count()
        .where("node IS NOT NULL AND count > 1")
        .isEmpty()
    ):
        return deduplicated
    has_id = docs[id_col].isNotNull()
    rows = deduplicated.where(has_id).select(F.struct("*").alias("row"))
    min_row = F.min_by("row", F.struct(F.col("row")[text_col], F.to_json("row"))).alias(
        "least"
    )
    unique_by_id = rows.groupBy(F.col("row")[id_col]).agg(min_row).select("least.*")
    return unique_by_id.union(deduplicated.where(~has_id))


def _select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        docs[id_col].cast("long").alias("node"),
        docs[text_col].cast("string").alias("text"),
    )


def _run_similarity_search(
    texts: DataFrame, similarity: SimilarityConfig
) -> _SearchResult:
    sketch = make_batch_udf(similarity.sketch, _SKETCH_SCHEMA)("text").alias("sketch")
    sketches = stage(
        texts.select("node", sketch).select("node", "sketch.*"), "sketches"
    )
    sketches_with_id = sketches.where("node IS NOT NULL")
    members, exact_links = run_concurrently(
        texts.sparkSession,
        lambda: stage(_find_candidate_buckets(sketches_with_id, similarity), "buckets"),
        lambda: _link_identical_bags(sketches_with_id),
    )
    candidates = _broadcast_if_small(members.select("node").distinct())
    bag = make_batch_udf(similarity.bags, "BINARY")("text").alias("bag")
    bags = stage(
        texts.join(candidates, "node", "semi").select("node", bag).distinct(), "bags"
    )

    links = _verify(_assign_initial_blocks(members, similarity), bags, similarity)
    links = links.union(
        exact_links.selectExpr("a", "b", "1D", "a AS joined", "b AS lowest")
    )
    clusters = _find_connected_components(links)

    hot_buckets = members.where(F.col("n_members") > similarity.crowd)
    unresolved = stage(
        _find_unresolved_groups(_with_class_ids(hot_buckets, clusters)), "crowds"
    )
    if not unresolved.isEmpty():
        new_links = _verify(
            _build_comparison_blocks(_prune_candidates(unresolved, bags, similarity)),
            bags,
            similarity,
        )
        if not new_links.isEmpty():
            links = links.union(new_links)
            star_edges = clusters.select("node", "component")
            clusters = _find_connected_components(
                new_links.select("joined", "lowest").union(star_edges)
            )
    return _SearchResult(sketches, links.select("a", "b", "similarity"), clusters)


def _link_identical_bags(sketches: DataFrame) -> DataFrame:
    nodes = sketches.selectExpr("fingerprint", "node AS a")
    aggs = {"b": "min(a)", "highest": "max(a)"}
    duplicates = join_group_totals(
        nodes, ["fingerprint"], aggs, "b < highest", scatter_by="a"
    )
    return stage(duplicates.where("a != b").select("a", "b"), "copies")


def _find_candidate_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of buckets with multiple distinct bags. ``load`` is a fraction of a block."""
    members = (
        sketches.groupBy("fingerprint")
        .agg(
            F.min("node").alias("node"),
            F.first("size").alias("size"),
            F.first("buckets").alias("buckets"),
        )
        .selectExpr("explode(buckets) AS bucket", "node", "size")
    )
    load = F.expr(
        f"greatest(size / {similarity.block_shingles}, 1D / {similarity.block_texts})"
    )
    aggs = {"n_members": "count(*)", "lowest": "min(node)", "n_shingles": "sum(size)"}
    candidates = join_group_totals(
        members, ["bucket"], aggs, "n_members > 1", scatter_by="node"
    )
    return candidates.withColumn("load", load)


def _assign_initial_blocks(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign candidates to blocks for the first verification pass.

    Small buckets with the same minimum id share a block, so most pairs are compared only once.
    Among its hot buckets, a text is assigned to the two largest that fit in a block, and to a random
    block in each of the two largest that do not. The blocks overlap, so their matches connect.
    """
    is_hot = f"n_members > {similarity.crowd}"
    n_blocks = (
        f"1 + greatest(n_shingles div {similarity.block_shingles}, "
        f"n_members div {similarity.block_texts})"
    )
    random_block = f"struct(bucket, pmod(xxhash64(bucket, node), {n_blocks}))"
    rank_window = f"PARTITION BY node, {n_blocks} > 1 ORDER BY n_members DESC, bucket"
    return (
        members.repartition("node")
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS rank")
        .where(f"rank <= 2 OR NOT {is_hot}")
        .selectExpr(
            f"IF({is_hot}, xxhash64({random_block}), xxhash64(lowest)) AS block",
            "node",
            "node AS class_id",
        )
        .distinct()
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Group members of multi-cluster buckets by ``leader``, the bucket's largest cluster.

    A large cluster dominates its buckets in all bands, so each text appears once, not once per band.
    """
    with_counts = join_group_totals(
        members, ["bucket", "class_id"], {"n": "count(*)"}, "true", "node"
    )
    aggs = {
        "leader": "min(struct(-n, class_id)).class_id",
        "is_mixed": "min(n) < count(*)",
    }
    groups = join_group_totals(
        stage(with_counts, "crowded"), ["bucket"], aggs, "is_mixed", "node"
    )
    return groups.select("leader", "node", "class_id", "size", "load").distinct()


def _prune_candidates(
    groups: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """In large groups, drop texts outside the leader cluster that provably have no match.

    This avoids an all-pairs comparison of texts that share a long passage but differ elsewhere.
    A text's overlap is bounded by the number of its shingles found in other clusters, and a link
    requires at least ``threshold`` of the text's own size and t / (1 + t) of the combined size.
    """
    large_groups = groups.groupBy("leader").agg(
        F.sum("load").alias("total"), F.min("size").alias("least")
    )
    large_groups = stage(
        large_groups.where(f"total > {_PRUNING_THRESHOLD_BLOCKS}"), "large-crowds"
    )
    if large_groups.isEmpty():
        return groups
    item = F.explode(make_row_udf(decode_set_items, "ARRAY<BIGINT>")("bag")).alias(
        "item"
    )
    members = join_lookup(groups, large_groups, ["leader"]).join(bags, "node")
    items = members.select(*groups.columns, "least", item)
    aggs = {"is_shared": "min(class_id) < max(class_id)"}
    threshold = similarity.threshold
    min_overlap = f"greatest({threshold}D * size, {threshold / (1 + threshold)}D * (size + least))"
    candidates = (
        join_group_totals(
            items, ["leader", "item"], aggs, "is_shared", scatter_by="node"
        )
        .where("class_id != leader")
        .groupBy(*groups.columns, "least")
        .agg(F.expr("count(*) AS most_overlap"))
        .where(f"most_overlap >= {min_overlap} - {FLOAT_TOLERANCE}D")
    )
    tested_leaders = large_groups.selectExpr("leader AS tested_leader")
    untested = groups.join(
        tested_leaders, F.expr("leader = tested_leader AND class_id != leader"), "anti"
    )
    return stage(untested.unionByName(candidates.select(*groups.columns)), "crowds")


def _build_comparison_blocks(groups: DataFrame) -> DataFrame:
    """Build blocks that compare each text outside the leader cluster with the rest of its group.

    The leader cluster and the remaining texts are hash-partitioned separately, and each block pairs
    two partitions. Pairs of partitions within the leader cluster are skipped.
    """
    # Sum loads as exact decimals so that partitioning is deterministic across task retries.
    load = "CAST(load AS DECIMAL(20, 9))"
    partition_counts = {
        "outer": f"INT(ceil(sum(IF(class_id = leader, 0, {load}))))",
        "inner": f"INT(ceil(sum(IF(class_id = leader, {load}, 0))))",
    }
    return (
        join_group_totals(
            groups, ["leader"], partition_counts, "outer > 0", scatter_by="node"
        )
        .selectExpr(
            "*",
            """IF(class_id = leader, outer + pmod(hash(node), inner), pmod(hash(node), outer))
                AS part""",
            "explode(sequence(0, IF(class_id = leader, outer, outer + inner) - 1)) AS other",
        )
        .where("part != other")
        .selectExpr(
            "xxhash64(leader, least(part, other), greatest(part, other)) AS block",
            "node",
            "class_id",
        )
    )


def _verify(
    blocks: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find verified links between clusters in each block. Small blocks share an Arrow batch.

    Each link also records that cluster ``joined`` was merged into cluster ``lowest``. These pairs
    form star graphs rather than chains, so connected components converge in fewer iterations.
    """
    threshold = similarity.threshold

    def verify_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        for _, members in groupby(rows, itemgetter("block")):
            block = sorted(map(itemgetter("node", "class_id", "bag"), members))
            nodes, class_ids, encoded_bags = zip(*block, strict=True)
            sets = list(map(decode_set_items, encoded_bags))
            for *endpoints, score, min_class_id in find_spanning_links(
                sets, np.array(class_ids), threshold
            ):
                pair = {
                    "a": nodes[max(endpoints)],
                    "b": nodes[min(endpoints)],
                    "similarity": score,
                }
                yield {
                    **pair,
                    "joined": class_ids[endpoints[0]],
                    "lowest": min_class_id,
                }

    # Range partitioning balances row counts; hashing could put several full blocks in one task.
    partitioned = (
        blocks.join(bags, "node")
        .repartitionByRange("block")
        .sortWithinPartitions("block")
    )
    return stage(map_rows(partitioned, verify_blocks, _LINK_SCHEMA), "links")


def _find_connected_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("0 AS graph", "joined AS a", "lowest AS b")
    return components_by_leaf_pruning(edges, hub_edges=_HUB_DEGREE_THRESHOLD).drop(
        "graph"
    )


def _with_class_ids(df: DataFrame, clusters: DataFrame) -> DataFrame:
    labelled = df.join(clusters, "node", "left")
    return labelled.selectExpr(
        "* EXCEPT (component)", "coalesce(component, node) AS class_id"
    )


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint if the id list is small. Larger lists use a shuffle join."""
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids
