"""Jobs that process age-wise returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.years import filter_years
from rollbook.plans.defaults import REPORTING_YEAR
from rollbook.plans.questionnaire import ledger
from rollbook.plans.returns import agewise, imputation
from rollbook.session import run_concurrently
from rollbook.sources.sinks import publish
from rollbook.sources.tables import Source, read_table, read_tables
from rollbook.sources.workspace import checkpoint, resolve_output_folder


def agewise_enrolment(
    spark: SparkSession,
    source: Source,
    year: int = REPORTING_YEAR,
    status: str | None = None,
) -> DataFrame:
    """Count males and females in the register by class and age, in the school return format."""
    return agewise.build_from_register(
        read_table(spark, source, "enrolment", year), year, status
    )


def returns_to_long(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the schools' returns in long format, with integer ages and one row per sex.

    Output is written to ``returns_long``, and rows with an invalid age to ``returns_quarantine``.
    """
    returns = read_table(spark, source, "agewise_returns")
    folder = resolve_output_folder(spark, target, "returns")
    long_table, _ = run_concurrently(
        spark,
        lambda: publish(agewise.to_long(returns), f"{folder}/returns_long"),
        lambda: _quarantine_invalid_ages(returns, folder),
    )
    return long_table


def returns_grade_sheets(
    spark: SparkSession,
    source: Source,
    year: int = REPORTING_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Build sheets A5 and A6 from the schools' returns instead of from student records.

    Rows with an invalid age are written to ``returns_quarantine``, and grades missing from the
    template to ``returns_unplaced``.
    """
    returns, headers = read_tables(spark, source, "agewise_returns", "headers")
    returns = filter_years(returns, year)
    folder = resolve_output_folder(spark, target, "returns")
    ledger_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(agewise.build_grade_sheet_ledger(returns, headers)),
        lambda: _quarantine_invalid_ages(returns, folder, [year]),
    )
    publish(ledger.unplaced(ledger_df), f"{folder}/returns_unplaced", years=[year])
    return ledger_df.selectExpr(
        "school_year",
        "sheet",
        "heading AS grade",
        "cell_row",
        "cell_col",
        "n AS cell_value",
    )


def returns_vs_register(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile returns with the register by class to find overstated and missing returns."""
    tables = read_tables(spark, source, "agewise_returns", "enrolment")
    return agewise.compare_with_register(*tables)


def nonresponse_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Impute census counts for schools with few or no records, labelling each count's source."""
    return imputation.impute_census(
        *read_tables(spark, source, "enrolment", "agewise_returns")
    )


def _quarantine_invalid_ages(
    returns: DataFrame, folder: str, years: list[int] | None = None
) -> DataFrame:
    invalid_rows = agewise.filter_invalid_ages(returns)
    return publish(
        invalid_rows, f"{folder}/returns_quarantine", years=years, rebalance=True
    )
