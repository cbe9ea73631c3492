"""Code mappings for the administration database. Matching is case- and whitespace-sensitive."""

from __future__ import annotations

from rollbook.functions.text import Sql

IS_REPEATER: Sql = "status = 'R'"
IS_NEW_ENTRANT: Sql = "status = 'N'"
IS_QUALIFIED: Sql = "teaching_qual = 'Y'"
IS_MALE_OR_FEMALE: Sql = "gender IN ('M', 'F')"


def sex(gender: Sql = "gender") -> Sql:
    """Return ``M`` for exactly that code and ``F`` for any other. Null stays null."""
    return f"CASE WHEN {gender} = 'M' THEN 'M' WHEN {gender} IS NOT NULL THEN 'F' END"


def student_sector(school_type: Sql = "school_type") -> Sql:
    """Map school type 1 to ``Public`` and anything else, including null, to ``Private``."""
    return f"IF({school_type} = 1, 'Public', 'Private')"


def teacher_sector(school_type: Sql = "school_type") -> Sql:
    """Map school type 1 to ``PUBLIC``, 2 to ``PRIVATE`` and anything else to null."""
    return f"CASE {school_type} WHEN 1 THEN 'PUBLIC' WHEN 2 THEN 'PRIVATE' END"
