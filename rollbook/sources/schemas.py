"""Declared schemas for all input tables, and validation of sources against them.

All columns are nullable and keys may have duplicates, unless a job's documentation says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
CLASS_CODE = DecimalType(5, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_STUDENT_RECORD_FIELDS = {
    "student_id": BIGINT,
    "school_year": INT,
    "class_code": CLASS_CODE,
    "class_name": TEXT,
    "gender": TEXT,
    "dob": DATE,
    "school_type": INT,
    "status": TEXT,
}
_CELL_KEY_FIELDS = {"school_year": INT, "sheet": TEXT, "cell_row": INT, "cell_col": INT}

# A student's enrolment in a class for one year, from the database's student view or text exports.
STUDENT_RECORD_SCHEMA = _schema(**_STUDENT_RECORD_FIELDS)

# A populated cell of the published questionnaire.
PUBLISHED_CELL_SCHEMA = _schema(**_CELL_KEY_FIELDS, cell_value=BIGINT)

SCHEMAS = {
    "enrolment": _schema(**_STUDENT_RECORD_FIELDS, school_id=BIGINT, recorded_at=TIME),
    "assignments": _schema(
        staff_id=BIGINT,
        school_id=BIGINT,
        school_year=INT,
        class_code=CLASS_CODE,
        recorded_at=TIME,
    ),
    "staff": _schema(
        staff_id=BIGINT,
        gender=TEXT,
        teaching_qual=TEXT,
        qual_level=TEXT,
        qual_name=TEXT,
    ),
    "schools": _schema(school_id=BIGINT, school_type=INT, district=TEXT),
    "class_levels": _schema(class_code=CLASS_CODE, class_name=TEXT),
    "agewise_returns": _schema(
        school_id=BIGINT,
        school_year=INT,
        class_code=CLASS_CODE,
        class_name=TEXT,
        age_text=TEXT,
        male=BIGINT,
        female=BIGINT,
    ),
    "enrolment_changes": _schema(
        change_id=BIGINT,
        changed_at=TIME,
        is_delete=BooleanType(),
        **_STUDENT_RECORD_FIELDS,
        school_id=BIGINT,
    ),
    "enrolment_extract": _schema(line_id=BIGINT, file_name=TEXT, raw_line=TEXT),
    "headers": _schema(sheet=TEXT, header_text=TEXT, cell_col=INT),
    "stored_cells": _schema(school_id=BIGINT, **_CELL_KEY_FIELDS, cell_value=BIGINT),
    "cell_writes": _schema(
        write_id=BIGINT,
        written_at=TIME,
        school_id=BIGINT,
        **_CELL_KEY_FIELDS,
        write_mode=TEXT,
        amount=BIGINT,
    ),
    "level_rules": _schema(
        rule_id=BIGINT,
        scheme=TEXT,
        class_from=CLASS_CODE,
        class_to=CLASS_CODE,
        level_name=TEXT,
    ),
    "population": _schema(
        area_id=BIGINT,
        school_year=INT,
        age=INT,
        gender=TEXT,
        district=TEXT,
        residents=BIGINT,
    ),
}

# Columns that the questionnaire does not require. Jobs that use one fail if the source lacks it.
OPTIONAL_COLUMNS = {
    "enrolment": ("school_id", "recorded_at"),
    "assignments": ("recorded_at",),
    "staff": ("qual_level", "qual_name"),
    "schools": ("district",),
    "agewise_returns": ("school_id",),
}

_INTEGRAL_TYPES = (ByteType(), ShortType(), INT, BIGINT)
_SAFE_DIGITS = {INT: 9, BIGINT: 18}


class SchemaMismatch(ValueError):
    """A source is missing required data or has a type that cannot be converted losslessly."""


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source_label: str,
    optional_columns: Sequence[str] = (),
) -> DataFrame:
    """Select and cast the declared columns, or raise ``SchemaMismatch`` listing all mismatches.

    Column names match case-insensitively, and only lossless casts are applied. A class code with
    a larger scale than declared, or a date of birth stored as a timestamp, keeps its precision
    because truncation could change a level or an age. TIMESTAMP values are converted to
    TIMESTAMP_NTZ in the session time zone.
    """
    resolved_fields = _resolve_fields(
        df.schema, schema, source_label, optional_columns, _resolve_lossless_type
    )
    cast_exprs = (
        f"CAST(`{source_name}` AS {target_type.simpleString()}) AS {declared}"
        for source_name, target_type, declared in resolved_fields
    )
    return df if df.schema == schema else df.selectExpr(*cast_exprs)


def check_stored_types(
    actual_schema: StructType,
    schema: StructType,
    source_label: str,
    optional_columns: Sequence[str] = (),
) -> None:
    """Check that a Parquet file is readable with the declared schema, reporting all mismatches.

    This is stricter than ``conform_to_schema`` because no cast follows: each stored type must be
    the same as the declared type or narrower.
    """
    _resolve_fields(
        actual_schema, schema, source_label, optional_columns, _resolve_read_type
    )


def _resolve_fields(
    actual_schema: StructType,
    schema: StructType,
    source_label: str,
    optional_columns: Sequence[str],
    resolve_type: Callable[[DataType, DataType], DataType | None],
) -> list[tuple[str, DataType, str]]:
    """Return (source name, resolved type, declared name) per column, or raise on any mismatch."""
    fields_by_name = {field.name.lower(): field for field in actual_schema}
    resolved_fields, errors = [], []
    for field in schema:
        source_field = fields_by_name.get(field.name)
        if source_field is None:
            if field.name not in optional_columns:
                errors.append(f"{field.name} is missing")
        elif (
            target_type := resolve_type(source_field.dataType, field.dataType)
        ) is None:
            errors.append(
                f"{field.name} is {source_field.dataType.simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
        else:
            resolved_fields.append((source_field.name, target_type, field.name))
    if errors:
        raise SchemaMismatch(
            f"{source_label} does not fit its schema: {'; '.join(errors)}"
        )
    return resolved_fields


def _resolve_read_type(actual: DataType, declared: DataType) -> DataType | None:
    is_same_family = actual in _INTEGRAL_TYPES or type(actual) is type(declared)
    return (
        declared
        if is_same_family and _resolve_lossless_type(actual, declared) == declared
        else None
    )


def _resolve_lossless_type(actual: DataType, declared: DataType) -> DataType | None:
    if actual in (declared, NullType()):
        return declared
    if declared in _SAFE_DIGITS:
        is_narrower = actual in _INTEGRAL_TYPES[: _INTEGRAL_TYPES.index(declared)]
        is_safe_decimal = (
            isinstance(actual, DecimalType)
            and actual.scale == 0
            and actual.precision <= _SAFE_DIGITS[declared]
        )
        return declared if is_narrower or is_safe_decimal else None
    if isinstance(declared, DecimalType) and isinstance(actual, DecimalType):
        fits_declared = (
            actual.scale <= declared.scale
            and actual.precision - actual.scale <= declared.precision - declared.scale
        )
        return declared if fits_declared else actual
    if declared == TEXT and isinstance(actual, (StringType, CharType, VarcharType)):
        return declared
    if declared in (DATE, TIME) and actual in (TIME, TimestampType()):
        return TIME
    return None
