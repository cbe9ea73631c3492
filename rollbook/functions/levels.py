"""Schemes that map class codes to education levels.

Codes below 1 are preschool, 1 to 6 primary and 7 to 13 secondary; 8.1, 8.2, 10.1 and 10.2 are
vocational. The sheets group these codes differently, so each sheet specifies its scheme.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from rollbook.functions.text import (
    Sql,
    case_when,
    map_lookup,
    string_literal,
    string_array,
)


@dataclass(frozen=True)
class LevelRule:
    """A level and the conditions, such as ``>= 1``, that must all hold for its class codes."""

    level: str
    tests: tuple[Sql, ...]

    def matches(self, class_code: Sql) -> Sql:
        """Check that the class code satisfies every condition."""
        return " AND ".join(f"{class_code} {condition}" for condition in self.tests)


def level_below(level: str, limit: str) -> LevelRule:
    """Build a rule matching codes below ``limit``."""
    return LevelRule(level, (f"< {Decimal(limit):f}",))


def between(level: str, low: str, high: str) -> LevelRule:
    """Build a rule matching codes from ``low`` to ``high``, inclusive."""
    return LevelRule(level, (f">= {Decimal(low):f}", f"<= {Decimal(high):f}"))


def level_in(level: str, *codes: str) -> LevelRule:
    """Build a rule matching only the listed codes."""
    in_list = ", ".join(f"{Decimal(code):f}" for code in codes)
    return LevelRule(level, (f"IN ({in_list})",))


class LevelScheme:
    """An ordered list of level rules. The first match wins, and unmatched codes map to null."""

    def __init__(self, *rules: LevelRule) -> None:
        self.rules = rules

    @property
    def levels(self) -> list[str]:
        """The scheme's distinct levels, in rule order."""
        return list(dict.fromkeys(rule.level for rule in self.rules))

    def level(self, class_code: Sql = "class_code") -> Sql:
        """Map a class code to its level."""
        return case_when(
            (
                (rule.matches(class_code), string_literal(rule.level))
                for rule in self.rules
            ),
            string_literal(None),
        )

    def position(self, class_code: Sql = "class_code") -> Sql:
        """Return the zero-based index of a class code's level in ``levels``."""
        return case_when(
            (rule.matches(class_code), self.levels.index(rule.level))
            for rule in self.rules
        )


# Class codes by level. ISCED is the International Standard Classification of Education.
STUDENT_LEVELS = LevelScheme(
    level_below("ISCED 02", "1"),
    between("ISCED 1", "1", "6"),
    between("ISCED 24", "7", "8"),
    level_in("ISCED 25", "8.1", "8.2"),
    level_in("ISCED 35", "10.1", "10.2"),
    between("ISCED 34", "9", "13"),
)
TEACHER_LEVELS = LevelScheme(
    level_below("ISCED 02", "1"),
    between("ISCED 1", "1", "6"),
    between("ISCED 24", "7", "8"),
    between("ISCED 25", "8.1", "8.2"),
    between("ISCED 35", "10.1", "10.2"),
    between("ISCED 34", "9", "13"),
)
BROAD_LEVELS = LevelScheme(
    between("ISCED 1", "1", "6"),
    between("ISCED 2", "7", "8"),
    between("ISCED 3", "9", "13"),
)
ENTRY_LEVELS = LevelScheme(
    between("PRIMARY", "1", "6"),
    between("LOWER SECONDARY", "7", "8"),
)
STAGES = LevelScheme(
    level_below("PRESCHOOL", "1"),
    between("PRIMARY", "1", "6"),
    between("LOWER SECONDARY", "7", "8"),
    between("UPPER SECONDARY", "9", "13"),
)
SCHEMES = {
    "student": STUDENT_LEVELS,
    "teacher": TEACHER_LEVELS,
    "broad": BROAD_LEVELS,
    "entry": ENTRY_LEVELS,
    "stage": STAGES,
}

# Maps each level to the headings it is reported under on the teacher sheets.
LEVEL_GROUPS = {
    "ISCED 02": ("ISCED 02",),
    "ISCED 1": ("ISCED 1",),
    "ISCED 24": ("ISCED 2", "ISCED 24+34"),
    "ISCED 25": ("ISCED 2", "ISCED 25+35"),
    "ISCED 34": ("ISCED 3", "ISCED 24+34"),
    "ISCED 35": ("ISCED 3", "ISCED 25+35"),
}


def level_groups(level: Sql = "level") -> Sql:
    """Return the array of reporting groups for a level.

    Secondary teaching is reported both by tier and by general or vocational orientation, so summing
    over all groups double-counts it.
    """
    return map_lookup(
        level, {name: string_array(groups) for name, groups in LEVEL_GROUPS.items()}
    )
