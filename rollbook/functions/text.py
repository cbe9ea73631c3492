"""Helpers for building SQL expression strings."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

Sql = str


def string_literal(text: str | None) -> Sql:
    """Build an escaped string literal, or a string-typed null for ``None``."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> Sql:
    """Build an array of string literals."""
    return f"array({', '.join(map(string_literal, values))})"


def case_when(
    branches: Iterable[tuple[Sql, Sql | int]], otherwise: Sql | int = "NULL"
) -> Sql:
    """Build a ``CASE`` expression from ``(condition, value)`` pairs. The first match wins."""
    cases = " ".join(f"WHEN {condition} THEN {value}" for condition, value in branches)
    return f"CASE {cases} ELSE {otherwise} END" if cases else str(otherwise)


def map_lookup(text: Sql, mapping: Mapping[str, Sql | int]) -> Sql:
    """Look up ``text`` in a small mapping, returning null if the key is missing."""
    return case_when(
        (f"{text} = {string_literal(key)}", value) for key, value in mapping.items()
    )


def all_not_null(*columns: Sql) -> Sql:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def ascii_lower(text: Sql) -> Sql:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
