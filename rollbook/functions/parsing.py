"""Strict parsing of manually entered text.

A plain cast is too lenient for a census: it trims whitespace, rounds ``8.155`` and accepts ``2006``
as a date. Here, text must match the target type's format exactly, or the result is null.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from rollbook.functions.text import Sql, string_literal

UNKNOWN_AGE = "N/A"


def parse_strict(text: Sql, data_type: DataType) -> Sql:
    """Parse text as ``data_type``, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return f"nullif({text}, '')"
    return _cast_if_matches(
        text, _get_type_pattern(data_type), data_type.simpleString()
    )


def parse_age(age_text: Sql = "age_text") -> Sql:
    """Parse a 16-bit integer, allowing a sign and surrounding spaces. Return null if invalid."""
    return f"CAST({_cast_if_matches(age_text, ' *[+-]?[0-9]+ *', 'smallint')} AS INT)"


def is_valid_age(age_text: Sql = "age_text") -> Sql:
    """Check that the age is a parseable number, ``N/A`` or null. The result is never null."""
    unknown = string_literal(UNKNOWN_AGE)
    return f"(coalesce({age_text}, {unknown}) = {unknown} OR {parse_age(age_text)} IS NOT NULL)"


def format_age(age: Sql = "age") -> Sql:
    """Format an age as schools enter it: plain digits, or ``N/A`` for null."""
    return f"coalesce(CAST({age} AS STRING), {string_literal(UNKNOWN_AGE)})"


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "-?[0-9]+"
    if isinstance(data_type, DecimalType):
        fraction = f"([.][0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        return f"-?[0-9]{{1,{data_type.precision - data_type.scale}}}{fraction}"
    if isinstance(data_type, DateType):
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    raise TypeError(f"there is no strict text form for {data_type.simpleString()}")


def _cast_if_matches(text: Sql, pattern: str, type_name: str) -> Sql:
    return rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {type_name}), NULL)"
