"""Synthetic school system data, small enough to compute the expected questionnaire by hand."""

from __future__ import annotations

import pyarrow as pa

from tests.support import make_arrow_table

STUDENT_COLUMNS = (
    "student_id school_year class_code class_name gender dob school_type status"
)
STUDENTS = [
    (1, 2014, 0.1, "K1", "M", "2013-01-01", 1, "N"),
    (2, 2014, 1, "Class 1", "F", "2009-01-01", 1, "N"),
    (2, 2013, 0.3, "K3", "F", "2009-01-01", 1, "N"),
    (3, 2014, 1, "Class 1", "M", "2008-01-01", 2, "R"),
    (4, 2014, 1, "Class 1", "M", "2011-06-01", 3, "N"),
    (5, 2014, 1, "Class 1", "M", "2010-06-01", 1, "N"),
    (6, 2014, 7, "Class 7", "M", "1993-06-01", 1, "N"),
    (7, 2014, 8, "Class 8", "F", None, 1, "R"),
    (8, 2014, 8.1, "Voc 1", "F", "1987-06-01", 2, "R"),
    (9, 2014, 10.1, "Voc 3", "M", "1980-06-01", 2, "R"),
    (10, 2014, 2, "Class 2", None, "2007-01-01", 1, "P"),
    (11, 2014, 14, "Other", "F", "1995-06-01", 1, "P"),
]
ASSIGNMENTS = [
    (1, 1, 2014, 1),
    (1, 1, 2014, 2),
    (2, 1, 2014, 7),
    (2, 2, 2014, 9),
    (3, 2, 2014, 8.1),
    (3, 9, 2014, 1),
    (4, 1, 2014, 1),
    (9, 1, 2014, 1),
    (1, 1, 2013, 1),
]
HEADINGS = {
    ("A2", "A3"): [f"ISCED {level}" for level in ("02", "1", "24", "25", "34", "35")],
    ("A5", "A6"): [f"Grade {grade}" for grade in range(1, 7)],
    ("A10", "A12"): [
        f"ISCED {group}" for group in ("02", "1", "2", "3", "24+34", "25+35")
    ],
}

# Expected 2014 cells for each sheet, as (row, column, value).
CORRECTED_CELLS = {
    "A2": [(17, 17, 1), (17, 20, 1), (18, 20, 2), (21, 20, 1)]
    + [(17, 23, 1), (21, 23, 1), (22, 26, 1), (18, 32, 1)],
    "A3": [(17, 17, 1), (18, 20, 1), (19, 20, 1), (22, 20, 1)]
    + [(49, 20, 1), (36, 23, 1), (70, 26, 1), (42, 32, 1)],
    "A5": [(17, 17, 2), (20, 17, 1), (44, 17, 1)],
    "A6": [(28, 17, 1), (54, 20, 1)],
    "A7": [(17, 17, 1), (18, 47, 1), (17, 68, 1)],
    "A8": [(17, 17, 2), (38, 17, 1), (33, 23, 1)],
    "A10": [(17, 20, 2), (21, 23, 1), (21, 29, 1)]
    + [(22, 23, 1), (22, 26, 1), (22, 29, 1), (22, 32, 1)],
    "A12": [(17, 20, 2), (18, 23, 1), (18, 26, 1), (18, 29, 2)],
}
LITERAL_CELLS = CORRECTED_CELLS | {
    "A8": [(16, 17, 1), (17, 17, 1), (38, 17, 2), (34, 23, 1)],
    "A10": [(17, 20, 2), (17, 23, 1), (17, 29, 1)]
    + [(22, 23, 1), (22, 26, 1), (22, 29, 1), (22, 32, 1)],
}
REJECTS = [
    ("A2", "null_sex", 1),
    ("A2", "unmapped_level", 1),
    ("A3", "null_sex", 1),
    ("A3", "unmapped_level", 1),
    ("A3", "null_age", 1),
    ("A10", "unknown_sector", 1),
    ("A12", "null_sex", 1),
]

CELL_COLUMNS = "sheet cell_row cell_col cell_value"


def to_cell_rows(cells_by_sheet: dict[str, list[tuple]]) -> list[tuple]:
    """Flatten each sheet's cells into rows matching ``CELL_COLUMNS``."""
    return [(sheet, *cell) for sheet, cells in cells_by_sheet.items() for cell in cells]


def make_tiny_tables(students: list[tuple] = STUDENTS) -> dict[str, pa.Table]:
    """Build the source Arrow tables, optionally overriding the student rows."""
    headers = [
        (sheet, heading, 17 + 3 * index)
        for sheets, headings in HEADINGS.items()
        for sheet in sheets
        for index, heading in enumerate(headings)
    ]
    staff = [(1, "M", "Y"), (2, "F", "Y"), (3, "F", "N"), (4, None, "Y")]
    return {
        "enrolment": make_arrow_table("enrolment", STUDENT_COLUMNS, students),
        "assignments": make_arrow_table(
            "assignments", "staff_id school_id school_year class_code", ASSIGNMENTS
        ),
        "staff": make_arrow_table("staff", "staff_id gender teaching_qual", staff),
        "schools": make_arrow_table(
            "schools", "school_id school_type", [(1, 1), (2, 2)]
        ),
        "headers": make_arrow_table("headers", "sheet header_text cell_col", headers),
    }
