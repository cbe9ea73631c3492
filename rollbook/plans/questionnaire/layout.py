"""Questionnaire sheet definitions: record filters, dimensions and cell positions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from rollbook.functions import ages, codes, grades, levels
from rollbook.functions.text import Sql, case_when, map_lookup, string_literal


@dataclass(frozen=True)
class Sheet:
    """A sheet defined by SQL expressions over student record or teaching assignment counts.

    Attributes:
        name: The sheet's name in the template.
        needs: Required input columns.
        derived: Columns computed from the inputs and available to the other expressions.
        covers: Predicate selecting the records in scope for the sheet.
        skips: Predicates that exclude in-scope records, keyed by reason. The first match is used.
        heading: Name of the dimension laid out across the sheet's columns.
        headings: Array expression for the headings a record is counted under.
        dimensions: Expressions for the other dimensions, keyed by name.
        cell_row: Expression for the record's row.
        cell_col: Expression for the column, or ``None`` to look it up by heading in the template.
    """

    name: str
    needs: tuple[str, ...]
    heading: str
    headings: Sql
    dimensions: Mapping[str, Sql]
    cell_row: Sql
    cell_col: Sql | None = None
    derived: Mapping[str, Sql] = field(default_factory=dict)
    covers: Sql = "true"
    skips: Mapping[str, Sql] = field(default_factory=dict)

    @property
    def reason(self) -> Sql:
        """SQL expression for a record's skip reason; null if the record is counted."""
        return case_when(
            (
                (condition, string_literal(reason))
                for reason, condition in self.skips.items()
            ),
            string_literal(None),
        )


# Template positions: the first data row, each sheet's row offset from the male block to the female
# block, and the columns of the two sheets without headings. On the repeater sheet, each class spans
# three columns and upper secondary is reported as a single total.
FIRST_ROW = 17
FEMALE_OFFSETS = {
    "A2": 4,
    "A3": 29,
    "A5": 26,
    "A6": 20,
    "A7": 1,
    "A8": 20,
    "A10": 4,
    "A12": 1,
}
REPEATER_COLUMNS = {
    "ISCED 1": "14 + CAST(3 * class_code AS INT)",
    "ISCED 2": "23 + CAST(3 * class_code AS INT)",
    "ISCED 3": 68,
}
ENTRANT_COLUMNS = {"PRIMARY": 17, "LOWER SECONDARY": 23}

_SEX = codes.sex()
_STUDENT_LEVEL = {"student_level": levels.STUDENT_LEVELS.level()}
_SECTOR_POSITION = "IF(school_type = 1, 0, 1)"
_SKIP_NULL_SEX = {"null_sex": "gender IS NULL"}
_SKIP_UNMAPPED_STUDENT_LEVEL = {"unmapped_level": "student_level IS NULL"}
_SKIP_UNMAPPED_TEACHER_LEVEL = {"unmapped_level": "level IS NULL"}


def row_at(sheet_name: str, position: Sql = "0") -> Sql:
    """Return the SQL expression for the row at ``position`` within the male or female block."""
    return (
        f"{FIRST_ROW} + {position} + IF(gender = 'M', 0, {FEMALE_OFFSETS[sheet_name]})"
    )


def _grade_sheet(
    name: str, grade_filter: Sql, grade_expr: Sql, age_bands: ages.AgeBands
) -> Sheet:
    return Sheet(
        name=name,
        needs=("class_code", "class_name", "gender", "age"),
        covers=f"{grade_filter} AND {codes.IS_MALE_OR_FEMALE}",
        heading="grade",
        headings=f"array({grade_expr})",
        dimensions={"age_band": age_bands.label(), "sex": "gender"},
        cell_row=row_at(name, age_bands.position()),
    )


STUDENTS_BY_SECTOR = Sheet(
    name="A2",
    needs=("class_code", "gender", "school_type"),
    derived=_STUDENT_LEVEL,
    skips=_SKIP_NULL_SEX | _SKIP_UNMAPPED_STUDENT_LEVEL,
    heading="level",
    headings="array(student_level)",
    dimensions={"sector": codes.student_sector(), "sex": _SEX},
    cell_row=row_at("A2", _SECTOR_POSITION),
)
STUDENTS_BY_AGE = Sheet(
    name="A3",
    needs=("class_code", "gender", "age"),
    derived=_STUDENT_LEVEL,
    skips=_SKIP_NULL_SEX | _SKIP_UNMAPPED_STUDENT_LEVEL | {"null_age": "age IS NULL"},
    heading="level",
    headings="array(student_level)",
    dimensions={"age_band": ages.ALL_STUDENT_AGES.label(), "sex": _SEX},
    cell_row=row_at("A3", ages.ALL_STUDENT_AGES.position()),
)
PRIMARY_GRADES = _grade_sheet(
    "A5", grades.is_primary_grade(), grades.primary_grade(), ages.PRIMARY_AGES
)
LOWER_SECONDARY_GRADES = _grade_sheet(
    "A6",
    grades.is_lower_secondary_grade(),
    grades.lower_secondary_grade(),
    ages.LOWER_SECONDARY_AGES,
)
REPEATERS = Sheet(
    name="A7",
    needs=("class_code", "gender", "status"),
    derived={"broad_level": levels.BROAD_LEVELS.level()},
    covers=f"{codes.IS_REPEATER} AND broad_level IS NOT NULL",
    skips=_SKIP_NULL_SEX,
    heading="level",
    headings="array(broad_level)",
    dimensions={"class_code": "class_code", "sex": _SEX},
    cell_row=row_at("A7"),
    cell_col=map_lookup("broad_level", REPEATER_COLUMNS),
)
NEW_ENTRANTS = Sheet(
    name="A8",
    needs=("class_code", "gender", "status", "age"),
    derived={"entry_level": levels.ENTRY_LEVELS.level()},
    covers=f"{codes.IS_NEW_ENTRANT} AND entry_level IS NOT NULL",
    skips=_SKIP_NULL_SEX,
    heading="level",
    headings="array(entry_level)",
    dimensions={"age_band": ages.ENTRANT_AGES.label(), "sex": _SEX},
    cell_row=row_at("A8", ages.ENTRANT_AGES.position()),
    cell_col=map_lookup("entry_level", ENTRANT_COLUMNS),
)
TEACHERS_BY_SECTOR = Sheet(
    name="A10",
    needs=("level", "gender", "school_type"),
    skips=_SKIP_UNMAPPED_TEACHER_LEVEL
    | {"unknown_sector": f"{codes.teacher_sector()} IS NULL"},
    heading="level_group",
    headings=levels.level_groups(),
    dimensions={"sector": codes.teacher_sector(), "sex": "gender"},
    cell_row=row_at("A10", _SECTOR_POSITION),
)
QUALIFIED_TEACHERS = Sheet(
    name="A12",
    needs=("level", "gender"),
    skips=_SKIP_NULL_SEX | _SKIP_UNMAPPED_TEACHER_LEVEL,
    heading="level_group",
    headings=levels.level_groups(),
    dimensions={"sex": _SEX},
    cell_row=row_at("A12"),
)

GRADE_SHEETS = (PRIMARY_GRADES, LOWER_SECONDARY_GRADES)
STUDENT_SHEETS = (
    STUDENTS_BY_SECTOR,
    STUDENTS_BY_AGE,
    *GRADE_SHEETS,
    REPEATERS,
    NEW_ENTRANTS,
)
SHEETS = (*STUDENT_SHEETS, TEACHERS_BY_SECTOR, QUALIFIED_TEACHERS)
