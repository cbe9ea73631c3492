"""Sampling, machine learning and record linkage jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.defaults import REPORTING_YEAR, REVIEW_YEAR
from rollbook.plans.models import dropout, forecast, linkage, peers, sampling
from rollbook.plans.models.evaluation import EvaluationResult
from rollbook.sources.sinks import publish
from rollbook.sources.tables import Source, read_table
from rollbook.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def verification_sample(
    spark: SparkSession, source: Source, year: int = REPORTING_YEAR, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of each school's students for inspectors to verify."""
    return sampling.verification_sample(
        read_table(spark, source, "enrolment", year), year, seed
    )


def dropout_risk(
    spark: SparkSession,
    source: Source,
    year: int = REVIEW_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Train a dropout model on earlier years and score the students enrolled in ``year``.

    The model and baseline holdout errors are logged and written to ``dropout_errors``, which
    also records the ``has_converged`` flag.
    """
    result = dropout.predict_dropout(read_table(spark, source, "enrolment"), year)
    _report_errors(
        result, year, f"{resolve_output_folder(spark, target, 'models')}/dropout_errors"
    )
    return result.predictions


def school_roll_forecast(
    spark: SparkSession,
    source: Source,
    year: int = REVIEW_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Forecast next year's enrolment per school, as a fallback for schools that report late.

    The model and baseline holdout errors are logged and written to ``forecast_errors``.
    """
    result = forecast.forecast_rolls(read_table(spark, source, "enrolment"), year)
    _report_errors(
        result,
        year,
        f"{resolve_output_folder(spark, target, 'models')}/forecast_errors",
    )
    return result.predictions


def school_peer_groups(
    spark: SparkSession, source: Source, groups: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster schools into peer groups by student composition, for benchmarking."""
    return peers.peer_groups(read_table(spark, source, "enrolment"), groups, seed)


def student_record_linkage(spark: SparkSession, source: Source) -> DataFrame:
    """Link each child's records despite birth date typos, changed ids and placeholder ids."""
    return linkage.link_records(read_table(spark, source, "enrolment"))


def _report_errors(result: EvaluationResult, year: int, path: str) -> None:
    log.info(
        "held-out %s: %s (baseline: %s)",
        result.measure,
        result.error,
        result.baseline_error,
    )
    if not result.has_converged:
        log.warning("the model had not converged when it was scored")
    metrics = result.predictions.sparkSession.range(1, numPartitions=1).select(
        F.lit(year).alias("school_year"),
        F.lit(result.measure).alias("measure"),
        F.lit(result.error).cast("double").alias("error"),
        F.lit(result.baseline_error).cast("double").alias("baseline_error"),
        F.lit(result.has_converged).alias("has_converged"),
    )
    publish(metrics, path, years=[year])
