"""Cluster schools into peer groups by student composition."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import IS_REPEATER
from rollbook.functions.text import Sql, all_not_null
from rollbook.operators.counting import count_by
from rollbook.sources.workspace import stage

SHARES = {
    "preschool_share": "class_code < 1",
    "primary_share": "class_code BETWEEN 1 AND 6",
    "secondary_share": "class_code BETWEEN 7 AND 13",
    "female_share": "gender = 'F'",
    "repeater_share": IS_REPEATER,
}

MOST_ITERATIONS = 200
TOLERANCE = 1e-5
POINTS_PER_TASK = 100_000

Point = list[float]


def peer_groups(enrolment: DataFrame, n_groups: int = 5, seed: int = 0) -> DataFrame:
    """Return each school's shares, k-means ``peer_group`` and ``distance`` to the cluster mean."""
    profiles = stage(
        enrolment.where(all_not_null("school_id"))
        .groupBy("school_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) / count(*) AS {name}")
                for name, condition in SHARES.items()
            )
        ),
        "school_profiles",
    )
    # Deduplicate profiles into weighted points so a common profile cannot seed several centroids.
    distinct_profiles = count_by(profiles, *SHARES)
    n_distinct = distinct_profiles.count()
    k = min(n_groups, n_distinct)
    if k < 2:
        return profiles.selectExpr("*", "0 AS peer_group", "0D AS distance")

    # Initial centroids are sampled by position, so fix partitioning and order for reproducibility.
    partitioned = distinct_profiles.repartition(
        n_distinct // POINTS_PER_TASK + 2, *SHARES
    )
    assembler = VectorAssembler(inputCols=list(SHARES), outputCol="features")
    points = assembler.transform(partitioned.sortWithinPartitions(*SHARES))
    kmeans = KMeans(
        k=k, weightCol="n", maxIter=MOST_ITERATIONS, tol=TOLERANCE, seed=seed
    )
    fitted_centroids = sorted(
        centroid.tolist() for centroid in kmeans.fit(points).clusterCenters()
    )
    centroids, means = refine_centroids(profiles, fitted_centroids)
    distance_to_mean = f"array({', '.join(map(_distance, means))})[peer_group]"
    return profiles.selectExpr(
        "*", f"{_nearest_centroid(centroids)}.number AS peer_group"
    ).selectExpr("*", f"{distance_to_mean} AS distance")


def refine_centroids(
    profiles: DataFrame, centroids: list[Point]
) -> tuple[list[Point], list[Point]]:
    """Iterate to convergence with no empty clusters, and return the centroids and cluster means.

    Spark's k-means guarantees neither convergence nor non-empty clusters. Each iteration moves the
    centroids to their means and reseeds one empty cluster at the profile farthest from any centroid.
    """
    for _ in range(MOST_ITERATIONS):
        assigned = profiles.selectExpr(
            *SHARES, f"{_nearest_centroid(centroids)} AS nearest"
        )
        mean_rows = assigned.groupBy("nearest.number").avg(*SHARES).collect()
        group_means = {group: mean for group, *mean in mean_rows}
        means = [
            group_means.get(group, centroid) for group, centroid in enumerate(centroids)
        ]
        if empty_groups := [
            group for group in range(len(centroids)) if group not in group_means
        ]:
            farthest = f"max(struct(nearest.distance, {', '.join(SHARES)}))"
            _, *means[empty_groups[0]] = assigned.selectExpr(farthest).first()[0]
        elif max(map(math.dist, centroids, means)) <= TOLERANCE:
            return centroids, means
        centroids = means
    raise RuntimeError(
        f"the peer groups did not settle in {MOST_ITERATIONS} further iterations"
    )


def _nearest_centroid(centroids: list[Point]) -> Sql:
    candidates = (
        f"struct({_distance(centroid)} AS distance, {index} AS number)"
        for index, centroid in enumerate(centroids)
    )
    return f"least({', '.join(candidates)})"


def _distance(point: Point) -> Sql:
    squares = (
        f"pow({name} - {value!r}D, 2)"
        for name, value in zip(SHARES, point, strict=True)
    )
    return f"sqrt({' + '.join(squares)})"
