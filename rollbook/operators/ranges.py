"""Classify class codes using a table of range rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import Sql

# Codes are binned by their integer part. Out-of-range codes are clamped to the first or last bin.
_LOWEST_STEP, _HIGHEST_STEP = 0, 20


def match_range_rules(codes: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each row a ``scheme`` and ``level`` for every scheme in ``rules``.

    ``codes`` contains distinct rows with a ``class_code``. A rule covers ``class_from`` to
    ``class_to``, where null means unbounded, and the match with the lowest ``rule_id`` takes
    precedence. Rules are exploded into the integer bins they overlap, turning the range join into
    an equi-join. Each scheme also gets a fallback rule with no id that covers all bins, so
    unmatched codes are kept with a null level.
    """
    fallbacks = rules.select("scheme").distinct()
    first_bin = _clamp_class_code(f"coalesce(class_from, {_LOWEST_STEP})")
    last_bin = _clamp_class_code(f"coalesce(class_to, {_HIGHEST_STEP})")
    binned_rules = rules.unionByName(fallbacks, allowMissingColumns=True).withColumn(
        "step", F.expr(f"explode(sequence({first_bin}, {last_bin}))")
    )
    in_range = """class_code >= coalesce(class_from, class_code)
        AND class_code <= coalesce(class_to, class_code)"""
    return (
        codes.withColumn("step", F.expr(_clamp_class_code("class_code")))
        .join(binned_rules, "step")
        .groupBy("scheme", *codes.columns)
        .agg(F.expr(f"min_by(level_name, IF({in_range}, rule_id, NULL)) AS level"))
    )


def _clamp_class_code(class_code: Sql) -> Sql:
    return (
        f"CAST(least(greatest({class_code}, {_LOWEST_STEP}), {_HIGHEST_STEP}) AS INT)"
    )
