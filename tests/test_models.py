"""Tests for the invariants and holdout accuracy of sampling, sketches and models."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import chain, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.definitions import load_sql_definition
from rollbook.plans.indicators.jobs import approx_distinct_students
from rollbook.plans.models import dropout, forecast, jobs, linkage, peers, sampling
from rollbook.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    get_sample_folder,
    override_settings,
    get_shuffle_row_counts,
    table,
)

ROLLS_SQL = """
    SELECT school_id, school_year, count(DISTINCT student_id) AS roll FROM enrolment
    WHERE student_id IS NOT NULL AND school_id IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(scope="module", params=["sample", "awkward"])
def source(request, awkward_source):
    return get_sample_folder("sf0.01") if request.param == "sample" else awkward_source


@pytest.fixture(scope="module")
def enrolment(spark, source):
    return read_table(spark, source, "enrolment")


@pytest.fixture(scope="module")
def sample_enrolment(spark):
    return read_table(spark, get_sample_folder("sf0.01"), "enrolment")


def test_sample_has_expected_size_and_members(enrolment):
    students_by_school = defaultdict(set)
    for school, student in collect_rows(
        enrolment.where("school_year = 2014"), "school_id student_id"
    ):
        if None not in (school, student):
            students_by_school[school].add(student)
    samples = defaultdict(list)
    for row in sampling.verification_sample(enrolment, 2014, seed=1).collect():
        samples[row.school_id].append(row)

    assert samples.keys() == students_by_school.keys()
    for school, students in students_by_school.items():
        sample_size = min(len(students), max(5, -(-len(students) // 20)))
        assert sorted(row.draw for row in samples[school]) == list(
            range(1, sample_size + 1)
        )
        assert (
            len({row.student_id for row in samples[school]} & students) == sample_size
        )
        sizes_and_weights = {(row.n_students, row.weight) for row in samples[school]}
        assert sizes_and_weights == {(len(students), len(students) / sample_size)}


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    # 2,000 schools with the same ten students, of whom student 0 has eleven records.
    enrolment = spark.range(40_000).selectExpr(
        "id DIV 20 AS school_id",
        "greatest(id % 20 - 10, 0) AS student_id",
        "2014 AS school_year",
    )

    def collect_sample(df, seed):
        return collect_rows(
            sampling.verification_sample(df, 2014, seed), "student_id school_id draw"
        )

    sample = collect_sample(enrolment, 1)
    selection_counts = Counter(student for student, _, _ in sample)
    assert len(selection_counts) == 10 and all(
        900 < n < 1100 for n in selection_counts.values()
    )
    assert (
        collect_sample(enrolment.repartition(3), 1)
        == sample
        != collect_sample(enrolment, 2)
    )


def test_approx_distinct_counts_are_within_tolerance(spark, source):
    exact_counts = run_sql(
        """
        WITH known AS (
            FROM enrolment WHERE COLUMNS('student_id|school_id|school_year') IS NOT NULL
        ),
        scoped AS (SELECT * REPLACE (unnest([school_id, NULL]) AS school_id) FROM known)
        SELECT y.school_id, y.school_year, count(DISTINCT student_id) AS students, count(*) AS n
        FROM (SELECT DISTINCT school_id, school_year FROM scoped) y
        JOIN scoped s
            ON s.school_id IS NOT DISTINCT FROM y.school_id AND s.school_year <= y.school_year
        GROUP BY ALL
        """,
        source,
    ).to_pylist()
    estimates = {
        tuple(row[:2]): row for row in approx_distinct_students(spark, source).collect()
    }

    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["school_id"], expected["school_year"]]
        assert estimate.n_rows == expected["n"]
        assert estimate.n_students == pytest.approx(
            expected["students"], rel=0.03, abs=1
        )


def test_dropout_scores_every_student_in_year(enrolment, source):
    predictions = dropout.predict_dropout(enrolment, 2015).predictions

    outcomes_sql = f"""
        SELECT student_id, class_code, next_class IS NULL AS has_left
        FROM ({load_sql_definition("next_class_of_each_student")}) WHERE school_year = 2015
    """
    assert_matches_sql(
        predictions.where("risk BETWEEN 0 AND 1").drop("risk"), outcomes_sql, source
    )


def test_dropout_beats_class_average_baseline_without_data_leakage(sample_enrolment):
    result = dropout.predict_dropout(sample_enrolment, 2015)
    truncated = dropout.predict_dropout(
        sample_enrolment.where("school_year <= 2015"), 2015
    )

    scores = result.predictions.toPandas().sort_values("student_id")
    assert result.error == pytest.approx(((scores.risk - scores.has_left) ** 2).mean())
    assert result.error < result.baseline_error
    truncated_scores = truncated.predictions.toPandas().sort_values("student_id")
    np.testing.assert_allclose(truncated_scores.risk, scores.risk)


@pytest.mark.parametrize(
    "earlier",
    [
        [],
        [(1, 2014, 1)],
        [(2, 2014, 1)],
        [(1, 2014, 1), (2, 2014, 1)],
        [(1, 2014, 1), (2, 2014, 5)],
    ],
)
def test_dropout_handles_empty_or_minimal_training_data(earlier):
    enrolment = table(
        "enrolment", "student_id school_year class_code", [(1, 2015, 2), *earlier]
    )
    (prediction,) = dropout.predict_dropout(enrolment, 2015).predictions.collect()
    assert prediction.has_left and 0 < prediction.risk < 1


def test_dropout_uses_and_reports_unconverged_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dropout, "MOST_ITERATIONS", 1)
    predictions = jobs.dropout_risk(
        spark, get_sample_folder("sf0.01"), 2015, str(tmp_path)
    )

    assert len(collect_rows(predictions.where("class_code = 3"), "risk")) > 1
    (metrics,) = spark.read.parquet(f"{tmp_path}/dropout_errors").collect()
    assert not metrics.has_converged and metrics.error < 1.02 * metrics.baseline_error


def test_forecast_covers_every_open_school_and_reports_error(spark, source, tmp_path):
    forecasts = jobs.school_roll_forecast(spark, source, 2015, str(tmp_path))

    expected_sql = f"""
        SELECT school_id, max(roll) FILTER (school_year = 2015) AS last_roll,
            coalesce(max(roll) FILTER (school_year = 2016), 0) AS actual_roll
        FROM ({ROLLS_SQL}) GROUP BY ALL HAVING last_roll > 0
    """
    in_range_df = forecasts.where("predicted_roll BETWEEN 0 AND 1e9")
    assert_matches_sql(in_range_df.drop("predicted_roll"), expected_sql, source)
    schools = forecasts.toPandas()
    (metrics,) = spark.read.parquet(f"{tmp_path}/forecast_errors").collect()
    assert metrics.error == pytest.approx(
        abs(schools.predicted_roll - schools.actual_roll).sum()
    )
    assert metrics.baseline_error == abs(schools.last_roll - schools.actual_roll).sum()


def test_forecast_holdout_error_is_within_tolerance_without_data_leakage(
    sample_enrolment,
):
    result = forecast.forecast_rolls(sample_enrolment, 2015)
    truncated = forecast.forecast_rolls(
        sample_enrolment.where("school_year <= 2015"), 2015
    )

    assert result.error <= 1.1 * result.baseline_error
    columns = "school_id predicted_roll"
    assert collect_rows(truncated.predictions, columns) == collect_rows(
        result.predictions, columns
    )


def test_forecast_predicts_recovery_after_underreported_year():
    rows = [
        (student, school, year)
        for school in range(60)
        for year in range(2010, 2017)
        for student in range(10 if (school + year) % 4 == 0 else 20)
    ]
    enrolment = table("enrolment", "student_id school_id school_year", rows)
    result = forecast.forecast_rolls(enrolment, 2015)

    underreported_df = result.predictions.where("last_roll = 10")
    assert_rows(underreported_df, "predicted_roll actual_roll", [(20, 20)] * 15)
    # The remaining error comes from the 15 schools that underreport in the holdout year.
    assert (result.error, result.baseline_error) == (150, 300)


@pytest.mark.parametrize(
    ("n_schools", "rolls", "predicted"),
    [
        (2, [100, 120], 120),
        (19, [100, 120], 144),
        (20, [100, 120], 144),
        (20, [100, 150, 225], 337.5),
    ],
)
def test_forecast_extrapolates_growth_given_enough_training_data(
    n_schools, rolls, predicted
):
    rows = [
        (student, school, year)
        for school in range(n_schools)
        for year, roll in enumerate(rolls, start=2016 - len(rolls))
        for student in range(roll)
    ]
    enrolment = table("enrolment", "student_id school_id school_year", rows)
    forecasts = forecast.forecast_rolls(enrolment, 2015).predictions
    assert_rows(forecasts, "predicted_roll", [(predicted,)] * n_schools)


def test_forecast_is_robust_to_year_inflated_across_all_schools(sample_enrolment):
    wrong_year = F.expr("IF(pmod(hash(recorded_at), 3) = 0, 2014, school_year)")
    result = forecast.forecast_rolls(
        sample_enrolment.withColumn("school_year", wrong_year), 2015
    )
    assert result.error <= 1.1 * result.baseline_error


def test_peer_group_clustering_converges(enrolment, source):
    clustered_df = peers.peer_groups(enrolment)
    schools = clustered_df.toPandas()
    features = list(peers.SHARES)

    profiles_sql = """
        SELECT school_id, count(*) FILTER (class_code < 1) / count(*) AS preschool_share,
            count(*) FILTER (class_code BETWEEN 1 AND 6) / count(*) AS primary_share,
            count(*) FILTER (class_code BETWEEN 7 AND 13) / count(*) AS secondary_share,
            count(*) FILTER (gender = 'F') / count(*) AS female_share,
            count(*) FILTER (status = 'R') / count(*) AS repeater_share
        FROM enrolment WHERE school_id IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(
        clustered_df.select("school_id", *features), profiles_sql, source
    )
    centroids = schools.groupby("peer_group")[features].mean()
    distances = np.linalg.norm(
        schools[features].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    np.testing.assert_array_equal(schools.peer_group, distances.argmin(axis=1))
    np.testing.assert_allclose(schools.distance, distances.min(axis=1), atol=1e-12)


def test_peer_groups_are_independent_of_partitioning(spark, sample_enrolment):
    expected = collect_rows(peers.peer_groups(sample_enrolment), "school_id peer_group")
    with override_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        actual_df = peers.peer_groups(sample_enrolment.repartition(5, "dob"))
        assert collect_rows(actual_df, "school_id peer_group") == expected


@pytest.mark.parametrize("classes", [[1, 1, 1], [1, 9, 1, None]])
def test_peer_groups_with_fewer_profiles_than_groups(classes):
    clustered_df = peers.peer_groups(
        table("enrolment", "school_id class_code", enumerate(classes))
    )

    labels = dict(
        list(collect_rows(clustered_df.where("distance = 0"), "school_id peer_group"))
    )
    assert len(labels) == len(classes) and labels[0] == labels[2]
    assert len(set(labels.values())) == len(set(classes))


def test_empty_cluster_is_reinitialised_at_farthest_profile(spark, monkeypatch):
    profiles = spark.sql("VALUES (0D), (0.1D), (0.2D), (1D) AS t(x)").selectExpr(
        *(f"x AS {name}" for name in peers.SHARES)
    )
    initial_centroids = [[0.3] * 5, [9.0] * 5]

    _, centroids = peers.refine_centroids(profiles, initial_centroids)
    np.testing.assert_allclose(centroids, [[0.1] * 5, [1.0] * 5])
    monkeypatch.setattr(peers, "MOST_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        peers.refine_centroids(profiles, initial_centroids)


LINKAGE_COLUMNS = "student_id school_year school_id class_code gender dob status"


def test_linkage_handles_changed_missing_and_shared_ids():
    rows = [
        # A new id at the same school, after a birth date that was mistyped once.
        (1, 2012, 1, 1, "F", "2006-03-04", "N"),
        (1, 2013, 1, 2, "F", "2006-03-04", "P"),
        (1, 2014, 1, 3, "F", "1996-07-07", "P"),
        (2, 2015, 1, 4, "F", "2006-03-04", "N"),
        # A new id after a change of school, then a mistyped record without an id.
        (3, 2013, 1, 5, "M", "2002-05-06", "P"),
        (4, 2014, 2, 6, "M", "2002-05-06", "T"),
        (None, 2015, 2, 7, "M", "2002-05-07", "P"),
        # An ambiguous match: the new id could belong to either of two twins.
        (5, 2014, 3, 2, "F", "2007-08-09", "P"),
        (6, 2014, 3, 2, "F", "2007-08-09", "P"),
        (7, 2015, 3, 3, "F", "2007-08-09", "P"),
        # A new entrant at another school with the same birth date as a student who left.
        (8, 2014, 4, 1, "M", "2008-10-11", "N"),
        (9, 2015, 5, 1, "M", "2008-10-11", "N"),
        # One year recorded under a placeholder id shared with four other children.
        (10, 2012, 6, 1, "F", "2005-12-13", "N"),
        (99, 2013, 6, 2, "F", "2005-12-13", "P"),
        (10, 2014, 6, 3, "F", "2005-12-13", "P"),
        *[(99, 2010, 7, 9, "M", f"1995-0{month}-20", "P") for month in (1, 2, 3, 4)],
        (None, None, None, None, None, None, None),
    ]
    linked_df = linkage.link_records(table("enrolment", LINKAGE_COLUMNS, rows))

    assert_rows(
        linked_df.where("child_id < 100").select("student_id", "child_id").distinct(),
        "*",
        [(1, 1), (2, 1), (3, 3), (4, 3), (None, 3), (10, 10), (99, 10)]
        + [(n, n) for n in range(5, 10)],
    )
    assert linked_df.where("child_id >= 100").select("child_id").distinct().count() == 5


def test_linkage_matches_on_attributes_regardless_of_record_count():
    rows_by_child = {}
    for student in range(300):
        for child_index in range(2 + student % 3):
            dob = date(2000, 1, 1) + timedelta(student + 400 * child_index)
            rows_by_child["shares an id", student, child_index] = [
                (
                    student,
                    2013 + year,
                    10 * student + child_index,
                    1 + year,
                    "F",
                    dob,
                    "P",
                )
                for year in range(3)
            ]
    for n_records in (60, 61, 500):
        rows_by_child["many records", n_records] = [
            (
                1000 + n_records,
                2010 + n % 7,
                9000 + n,
                1 + n % 7,
                "M",
                "2004-02-03",
                "P",
            )
            for n in range(n_records)
        ]
    rows_by_child["entered twice, once without an id"] = [
        (student, 2014, 8000, 3, "M", "2005-04-05", "P") for student in (2000, None)
    ]
    rows_by_child["entered twice, once mistyped"] = [
        (2001, 2014, 8001, 3, "M", dob, "P") for dob in ("2005-06-07", "2005-06-17")
    ]
    rows_by_child["moved twice, with a slip each time"] = [
        (2003, year, school, year - 2009, "F", dob, "P")
        for year, school, dob in [
            (2010, 8004, "2003-12-13"),
            (2011, 8004, "2003-12-13"),
            (2011, 8005, "2003-12-14"),
            (2012, 8006, "2012-02-20"),
        ]
    ]
    rows_by_child["had an id"] = [(2002, 2011, 8002, 12, "M", "1993-08-09", "P")]
    rows_by_child["was given it later"] = [
        (2002, 2015, 8003, 1, "F", "2009-10-11", "N")
    ]
    ground_truth = {
        row[:3]: child for child, rows in rows_by_child.items() for row in rows
    }

    enrolment = table(
        "enrolment", LINKAGE_COLUMNS, chain.from_iterable(rows_by_child.values())
    )
    matches = {
        (ground_truth[row[:3]], row.child_id)
        for row in linkage.link_records(enrolment).collect()
    }
    assert (
        len(matches) == len({child_id for _, child_id in matches}) == len(rows_by_child)
    )


def test_extra_correct_records_do_not_split_child_with_mistyped_dob():
    rows, typos = [], ["2004-03-15", "2004-03-04", "1994-07-07"]
    for student, (n_years, typo, *extra) in enumerate(
        product((3, 6), typos, range(3), range(4))
    ):
        year, n_extra = extra
        dobs = ["2004-03-05", typo] + ["2004-03-05"] * (n_years - 2)
        rows += [
            (student, 2010 + n, student, 1 + n, "F", dob, "P")
            for n, dob in enumerate(dobs)
        ]
        rows += [
            (student, 2010 + year, 900 + n, 1 + year + n, "F", dobs[0], "T")
            for n in range(n_extra)
        ]
    year_dob_pairs = [(2010, "2001-02-03"), (2011, "2001-02-03"), (2011, "2001-02-13")]
    rows += [(999, year, 1, year - 2009, "M", dob, "P") for year, dob in year_dob_pairs]
    rows += [(998, *row[1:]) for row in rows[-3:]] + [
        (998, 2011, 2, 2, "M", "2001-02-03", "T")
    ]

    linked_df = linkage.link_records(table("enrolment", LINKAGE_COLUMNS, rows))
    assert linked_df.where("NOT has_own_id OR child_id != student_id").collect() == []


def test_linkage_has_high_precision_and_recall_on_corrupted_records():
    # Generate synthetic children with deliberately corrupted ids and birth dates.
    rng = random.Random(3)
    ground_truth = {}
    for child in range(3000):
        first_class = rng.randint(1, 7)
        gender = rng.choice("MF")
        dob = date(2005 - first_class, 1, 1) + timedelta(rng.randrange(730))
        student, school = child, rng.randrange(30)
        for year in range(6):
            is_transfer = rng.random() < 0.05
            school = rng.randrange(30) if is_transfer else school
            student += 10_000 * (rng.random() < (0.3 if is_transfer else 0.02))
            recorded_id = rng.choices([student, None, 999_999], [96, 1, 3])[0]
            recorded_dob = dob + timedelta(rng.random() < 0.02)
            status = "N" if year == 0 else "T" if is_transfer else "P"
            record = (
                recorded_id,
                2010 + year,
                school,
                first_class + year,
                gender,
                recorded_dob,
            )
            ground_truth[record] = child, status
    rows = [(*record, status) for record, (_, status) in ground_truth.items()]

    linked_rows = linkage.link_records(
        table("enrolment", LINKAGE_COLUMNS, rows)
    ).collect()

    def count_pairs(labels):
        return sum(n * (n - 1) // 2 for n in Counter(labels).values())

    labels = [(row.child_id, ground_truth[tuple(row[:6])][0]) for row in linked_rows]
    assert (
        count_pairs(labels) / count_pairs(predicted_id for predicted_id, _ in labels)
        > 0.995
    )
    assert count_pairs(labels) / count_pairs(true_id for _, true_id in labels) > 0.98


def test_linkage_preserves_records_and_allows_one_id_per_child_per_year(
    enrolment, source
):
    linked_df = linkage.link_records(enrolment).where("child_id IS NOT NULL")
    expected_sql = f"SELECT {', '.join(linkage.RECORD_COLUMNS)}, count(*) AS n_rows FROM enrolment GROUP BY ALL"
    assert_matches_sql(
        linked_df.select(*linkage.RECORD_COLUMNS, "n_rows"), expected_sql, source
    )
    grouped = linked_df.where("has_own_id AND school_year IS NOT NULL").groupBy(
        "child_id", "school_year"
    )
    assert (
        grouped.agg(F.count_distinct("student_id").alias("n")).where("n > 1").isEmpty()
    )


def test_linkage_is_independent_of_hot_id_threshold(spark, awkward_source):
    enrolment = read_table(spark, awkward_source, "enrolment")
    expected = collect_rows(linkage.link_records(enrolment))
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_rows(linkage.link_records(enrolment, hot_id_rows=0)) == expected


def test_linkage_shuffles_records_with_regular_ids_once(spark, monkeypatch):
    rows = [
        (
            student,
            2010 + year,
            student % 9,
            1 + year,
            "F",
            date(2003, 1, 1) + timedelta(student),
        )
        for student in range(300)
        for year in range(8)
    ]
    rows.append((None, 2018, 0, 9, "F", date(2003, 1, 1)))
    enrolment = table("enrolment", " ".join(linkage.RECORD_COLUMNS), rows, status="P")
    original_stage = linkage.stage
    shuffle_row_counts = []

    def spy_on_stage(df, name):
        shuffle_row_counts.extend(get_shuffle_row_counts(df))
        return original_stage(df, name)

    monkeypatch.setattr(linkage, "stage", spy_on_stage)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        linked_df = linkage.link_records(enrolment)
        shuffle_row_counts.extend(get_shuffle_row_counts(linked_df))
    assert sum(n > 0.9 * len(rows) for n in shuffle_row_counts) == 1
    assert_rows(linked_df, "child_id", [(row[0] or 0,) for row in rows])
