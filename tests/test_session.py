"""Tests for the SparkSession helpers: concurrent actions and session cloning."""

from __future__ import annotations

from threading import Barrier

import pytest

from rollbook.session import run_concurrently, get_shuffle_partitions, clone_session
from tests.support import override_settings


def test_concurrent_actions_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def extend_label(suffix):
        sc.setLocalProperty("label", sc.getLocalProperty("label") + suffix)
        barrier.wait()
        return sc.getLocalProperty("label")

    sc.setLocalProperty("label", "census ")
    labels = run_concurrently(
        spark, lambda: extend_label("a"), lambda: extend_label("b")
    )
    assert labels == ["census a", "census b"]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_clone_session_inherits_config_without_modifying_original(spark):
    with override_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": 2})

    assert cloned_session.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert (get_shuffle_partitions(cloned_session), get_shuffle_partitions(spark)) == (
        2,
        8,
    )
