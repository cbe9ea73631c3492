"""Parse text exports of student records: one record per line, pipe-delimited, unquoted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from rollbook.functions.parsing import parse_strict
from rollbook.functions.text import case_when, string_literal
from rollbook.sources.schemas import STUDENT_RECORD_SCHEMA


def parse_lines(
    lines: DataFrame, schema: StructType = STUDENT_RECORD_SCHEMA
) -> DataFrame:
    """Validate each ``raw_line``, adding a ``verdict`` and, if it is ``ok``, the typed fields.

    Other lines get the first matching verdict of ``blank``, ``header``, ``field_count`` and
    ``bad_<field>``, which names the first invalid field. An empty field is valid and is parsed
    as null.
    """
    raw_fields = {
        field.name: f"get(fields, {index})" for index, field in enumerate(schema)
    }
    error_checks = [
        ("coalesce(raw_line, '') = ''", "blank"),
        (f"startswith(raw_line, '{schema.names[0]}|')", "header"),
        (f"size(fields) != {len(schema)}", "field_count"),
        *(
            (
                f"{raw_fields[field.name]} != '' AND {field.name} IS NULL",
                f"bad_{field.name}",
            )
            for field in schema
            if field.dataType != StringType()
        ),
    ]
    verdict_expr = case_when(
        ((check, string_literal(error)) for check, error in error_checks), "'ok'"
    )
    parsed_fields = ", ".join(
        f"{parse_strict(raw_fields[field.name], field.dataType)} AS {field.name}"
        for field in schema
    )
    return (
        lines.selectExpr("*", r"split(raw_line, r'\|') AS fields")
        # The generator blocks predicate pushdown. Without it, a filter on the verdict would be
        # rewritten to split and parse the line again for every check.
        .selectExpr("*", f"inline_outer(array(struct({parsed_fields})))")
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr(
            *lines.columns,
            "verdict",
            *(f"IF(verdict = 'ok', {name}, NULL) AS {name}" for name in schema.names),
        )
    )
