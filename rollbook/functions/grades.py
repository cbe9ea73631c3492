"""Class filters and grade labels for the two grade sheets.

Only general classes are included. They are distinguished from vocational ones by name, not by code.
"""

from __future__ import annotations

from rollbook.functions.text import Sql

LAST_PRIMARY_CLASS = 6


def is_primary_grade(
    class_code: Sql = "class_code", class_name: Sql = "class_name"
) -> Sql:
    """Match general classes with a code of at most 6, with no lower bound."""
    return f"({_is_general_class(class_name)} AND {class_code} <= {LAST_PRIMARY_CLASS})"


def is_lower_secondary_grade(
    class_code: Sql = "class_code", class_name: Sql = "class_name"
) -> Sql:
    """Match general classes with a code of at least 7, with no upper bound."""
    return f"({_is_general_class(class_name)} AND {class_code} >= {LAST_PRIMARY_CLASS + 1})"


def primary_grade(class_name: Sql = "class_name") -> Sql:
    """Convert a class name to a grade label, e.g. ``Class 3`` to ``Grade 3``."""
    return f"replace({class_name}, 'Class', 'Grade')"


def lower_secondary_grade(class_code: Sql = "class_code") -> Sql:
    """Return the grade label. Numbering restarts after primary, so 7 and 7.5 are ``Grade 1``."""
    return f"concat('Grade ', CAST(CAST({class_code} AS INT) - {LAST_PRIMARY_CLASS} AS STRING))"


def _is_general_class(class_name: Sql) -> Sql:
    return f"contains({class_name}, 'Class ')"
