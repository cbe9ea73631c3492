"""Test generic operators against naive reference implementations, with and without hot keys."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.functions.levels import TEACHER_LEVELS
from rollbook.operators import groups
from rollbook.operators.cells import CELL_KEY, replay_edits
from rollbook.operators.components import (
    components_by_leaf_pruning,
    connected_components,
)
from rollbook.operators.counting import join_counts, count_by
from rollbook.operators.joins import (
    join_group_totals,
    lookup_join,
    bloom_prefilter,
    salted_join,
    sparse_join,
)
from rollbook.operators.pairing import join_staff
from rollbook.operators.years import MAX_YEARS, filter_years, distinct_years
from rollbook.sources.tables import read_tables
from tests.support import (
    assert_rows,
    collect_rows,
    override_settings,
    get_shuffle_row_counts,
    table,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def largest_partition_share(df):
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_counts_matches_counting_after_join(spark, how):
    choose = random.Random(1).choice
    left = [(choose([None, 1, 2, 3]), choose("ab")) for _ in range(40)]
    right = [(choose([None, 1, 2, 4]), choose([None, "x"])) for _ in range(20)]
    left = spark.createDataFrame(left, "k INT, l STRING")
    right = spark.createDataFrame(right, "k INT, r STRING")

    joined_df = join_counts(
        count_by(left, "k", "l"), count_by(right, "k", "r"), "k", how
    )
    assert collect_rows(joined_df, "k l r n") == collect_rows(
        count_by(left.join(right, "k", how), "k", "l", "r")
    )


def test_year_helpers_handle_null_year_and_empty_list():
    df = table("enrolment", "school_year", [(2015,), (None,), (2014,), (2014,)])

    assert distinct_years(df) == [2014, 2015, None]
    assert_rows(filter_years(df, [2015, None]), "school_year", [(2015,), (None,)])
    assert filter_years(df, []).isEmpty()


@pytest.mark.parametrize("busiest_groups", [1, 100])
def test_group_totals_are_exact_for_hot_and_regular_keys(
    spark, monkeypatch, busiest_groups
):
    monkeypatch.setattr(groups, "BUSIEST_GROUPS", busiest_groups)
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN id % 2 WHEN id < 280 THEN id DIV 3 END AS k"
    )
    aggs = {"size": "count(*)", "first_odd": "min(IF(id % 2 = 1, id, NULL))"}

    expected_df = df.selectExpr(
        "*", *(f"{sql} OVER (PARTITION BY k)" for sql in aggs.values())
    )
    assert collect_rows(groups.with_group_totals(df, ["k"], aggs, 10)) == collect_rows(
        expected_df
    )


def test_group_totals_avoid_skew_on_hot_key(spark):
    df = spark.range(120_000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS k")
    with override_settings(spark, NO_COALESCING):
        totals_df = groups.with_group_totals(df, ["k"], {"size": "count(*)"}).where(
            "size > 0"
        )
        assert largest_partition_share(totals_df) < 0.15


def test_sample_per_group_selects_lowest_hashes_regardless_of_partitioning(spark):
    members = spark.range(6000).selectExpr(
        "IF(id < 4000, 0, id % 70) AS school", "id DIV 2 AS pupil"
    )
    expected_df = (
        members.distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY school ORDER BY xxhash64(9L, school, pupil)) AS draw",
            "count(*) OVER (PARTITION BY school) AS group_size",
        )
        .where("draw <= group_size DIV 4")
    )
    for n_partitions in (1, 50):
        with override_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            sampled_df = groups.sample_per_group(
                members, ["school"], "pupil", "group_size DIV 4", seed=9
            )
            assert collect_rows(sampled_df.drop("quota")) == collect_rows(expected_df)


def test_replay_matches_applying_edits_sequentially(spark, awkward_source):
    stored_cells, edits = read_tables(
        spark, awkward_source, "stored_cells", "cell_writes"
    )
    values = {row[:5]: row.cell_value for row in stored_cells.collect()}
    for edit in sorted(
        set(edits.collect()), key=lambda edit: (edit.written_at, edit.write_id)
    ):
        cell_key = tuple(edit[column] for column in CELL_KEY)
        if edit.write_mode == "set":
            values[cell_key] = edit.amount
        elif edit.write_mode == "add" and edit.amount is not None:
            values[cell_key] = (values.get(cell_key) or 0) + edit.amount

    expected = [(*cell_key, value) for cell_key, value in values.items()]
    assert_rows(
        replay_edits(stored_cells, edits), " ".join(stored_cells.columns), expected
    )


def reference_connected_components(edges):
    labels = {(graph, node): node for graph, *endpoints in edges for node in endpoints}
    while any(labels[graph, a] != labels[graph, b] for graph, a, b in edges):
        for graph, a, b in edges:
            labels[graph, a] = labels[graph, b] = min(
                labels[graph, a], labels[graph, b]
            )
    return Counter(
        (graph, node, root) for (graph, node), root in labels.items() if node != root
    )


@pytest.mark.parametrize("edges_in_memory", [1, 1_000_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_in_memory):
    rng = random.Random(2)
    chain = rng.sample(range(-(2**62), 2**62, 2**50), 120)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:], strict=False)]
    edges += [(2, 500, spoke) for spoke in range(450, 550)] * 2
    edges += [(3, rng.randrange(450, 650), rng.randrange(450, 650)) for _ in range(130)]

    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_in_memory}
    ):
        edges_df = spark.createDataFrame(edges, "graph INT, a LONG, b LONG")
        assert collect_rows(
            connected_components(edges_df, edges_in_memory)
        ) == reference_connected_components(edges)


@pytest.mark.parametrize(
    "edges_in_memory", [100, 10_000], ids=["core rewired", "core settled"]
)
def test_leaf_pruning_matches_reference_regardless_of_core_size(spark, edges_in_memory):
    rng = random.Random(3)
    chain = rng.sample(range(-(2**62), 2**62, 2**50), 120)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:], strict=False)]
    edges += [(2, 500, spoke) for spoke in range(450, 550)] * 2
    edges += [(3, 900, spoke) for spoke in range(450, 550)]
    edges += [(4, node, rng.randrange(300)) for node in [*range(300, 400)] * 2]

    edges_df = spark.createDataFrame(edges, "graph INT, a LONG, b LONG")
    components_df = components_by_leaf_pruning(edges_df, edges_in_memory, hub_edges=20)
    assert collect_rows(components_df) == reference_connected_components(edges)


def test_salted_join_matches_plain_join_and_avoids_skew(spark):
    df = spark.range(8000).selectExpr(
        "id", "IF(id % 2 = 0, 1, nullif(id % 999, 5)) AS key"
    )
    lookup = spark.range(900).selectExpr("id AS key", "-id AS value")

    with override_settings(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = salted_join(df, lookup, "key", hot_group_rows=100)
        assert collect_rows(joined_df) == collect_rows(df.join(lookup, "key", "left"))
        assert largest_partition_share(joined_df) < 0.3


@pytest.mark.parametrize(
    ("how", "hot_id"), [("inner", "0"), ("left", "0"), ("left", "NULL")]
)
def test_join_staff_matches_plain_join_counts_and_avoids_skew(spark, how, hot_id):
    assignments = spark.range(8000).selectExpr(
        f"IF(id % 4 > 0, {hot_id}, id % 997) AS staff_id",
        "id DIV 2 AS school_id",
        "2014 AS school_year",
        "id % 15 AS class_code",
    )
    staff = spark.range(1200).selectExpr(
        "id % 900 AS staff_id", "IF(id % 7 > 2, 'F', 'M') AS gender"
    )
    keys = ("school_year", f"{TEACHER_LEVELS.level()} AS level", "school_id", "gender")
    expected_df = count_by(
        assignments.join(staff, "staff_id", how), "staff_id", *keys
    ).drop("staff_id")

    with override_settings(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = join_staff(
            assignments,
            staff,
            TEACHER_LEVELS,
            ["school_id"],
            how=how,
            hot_group_rows=100,
        )
        assert collect_rows(joined_df.select(expected_df.columns)) == collect_rows(
            expected_df
        )
        assert largest_partition_share(joined_df) < 0.4


def test_distinct_years_raises_above_max_years(spark):
    def make_years_df(count):
        return spark.range(count).selectExpr("INT(id) AS school_year")

    assert distinct_years(make_years_df(MAX_YEARS)) == list(range(MAX_YEARS))
    with pytest.raises(ValueError, match="school_year has over"):
        distinct_years(make_years_df(5), make_years_df(MAX_YEARS + 1))


def test_join_group_totals_adds_totals_per_key_and_avoids_skew(spark):
    df = spark.range(8000).selectExpr("id", "IF(id < 6000, -1, id % 1500) AS key")

    with override_settings(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = join_group_totals(df, ["key"], {"n": "count(*)"}, "n > 1", "id")
        pair_rows = [(row_id, 2) for row_id in (*range(6000, 6500), *range(7500, 8000))]
        assert_rows(
            joined_df, "id n", [(row_id, 6000) for row_id in range(6000)] + pair_rows
        )
        assert largest_partition_share(joined_df) < 0.3


@pytest.mark.parametrize("broadcast_limit", [-1, 1 << 20])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(
    spark, how, broadcast_limit
):
    df = spark.range(900).selectExpr(
        "id", "IF(id % 2 = 0, 1, nullif(id % 99, 5)) AS a", "0 AS b"
    )
    lookup = spark.range(90).selectExpr(
        "id DIV 2 AS a", "INT(id % 3 DIV 2) AS b", "-id AS value"
    )

    with override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        joined_df = lookup_join(df, lookup, ["a", "b"], how, hot_group_rows=10)
        assert collect_rows(joined_df) == collect_rows(df.join(lookup, ["a", "b"], how))


@pytest.mark.parametrize("broadcast_limit", [-1, 1 << 20])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_join_matches_plain_join_with_nulls_and_mixed_key_types(
    spark, how, broadcast_limit
):
    df = spark.range(900).selectExpr(
        "id", "IF(id % 2 = 0, 1, nullif(id % 99, 5)) AS a", "0 AS b"
    )
    lookup = spark.range(90).selectExpr(
        "nullif(INT(id DIV 2), 7) AS a", "id % 3 AS b", "-id AS v"
    )

    with override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        joined_df = sparse_join(df, lookup, ["a", "b"], how, hot_group_rows=10)
        assert collect_rows(joined_df) == collect_rows(df.join(lookup, ["a", "b"], how))


def test_sparse_join_avoids_skew_when_hot_key_is_in_lookup(spark):
    df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup = spark.range(0, 8000, 101).selectExpr("id AS key", "-id AS value")

    with override_settings(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert (
            largest_partition_share(sparse_join(df, lookup, ["key"], "left", 100)) < 0.3
        )


@pytest.mark.parametrize(
    ("filter_words", "most_strangers"), [(1 << 12, 20), (1, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_even_if_saturated(
    spark, filter_words, most_strangers
):
    keys_df = spark.range(0, 50_000, 50)
    candidates = collect_rows(
        bloom_prefilter(spark.range(50_000), keys_df, ["id"], filter_words)
    )
    assert (
        candidates >= collect_rows(keys_df)
        and candidates.total() <= 1000 + most_strangers
    )


def test_with_successor_matches_lead_window_and_avoids_skew(spark):
    df = spark.range(6000).selectExpr(
        "IF(id % 3 > 0, 7, id % 500) AS key", "id % 11 AS at", "id"
    )
    lead_expr = "lead(struct(at, id)) OVER (PARTITION BY key ORDER BY at, id)"

    with override_settings(spark, NO_COALESCING):
        actual_df = groups.with_successor(df, ["key"], ["at", "id"])
        assert collect_rows(actual_df) == collect_rows(df.selectExpr("*", lead_expr))
        assert largest_partition_share(actual_df.where("successor IS NOT NULL")) < 0.5


def test_with_successor_shuffles_one_boundary_row_per_range_partition(spark):
    df = spark.range(3000).selectExpr(
        "id DIV 7 AS key", "nullif(id % 3, 1) AS at", "id"
    )
    lead_expr = "lead(struct(at, id)) OVER (PARTITION BY key ORDER BY at, id)"

    with override_settings(
        spark, {**NO_COALESCING, "spark.sql.shuffle.partitions": 16}
    ):
        actual_df = groups.with_successor(df, ["key"], ["at", "id"])
        *boundary_shuffle_counts, _ = sorted(get_shuffle_row_counts(actual_df))
        assert max(boundary_shuffle_counts) <= 16
        assert collect_rows(actual_df) == collect_rows(df.selectExpr("*", lead_expr))
        assert groups.with_successor(
            df.where("id < 0"), ["key"], ["at", "id"]
        ).isEmpty()
