"""Small test tables made up mostly of edge cases.

All values are synthetic, including the corrupted text. They are sampled from short lists of
boundary values, so nulls, ties, duplicate keys and duplicate rows are common.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa

from tests.support import make_arrow_table

INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1

YEARS = [
    *(None, 0, -INT_MAX - 1, INT_MAX - 9, 10000, 2009),
    *[2012, 2013, 2016] * 5,
    *[2014, 2015] * 12,
]
CLASS_CODES = [
    *(None, -999.99, -1, -0.5, 0.1, 0.99, 1.5, 6.01, 6.5, 7.5, 8.1, 8.15, 8.2, 8.5),
    *(9, 10, 10.1, 10.15, 10.2, 10.3, 13, 13.01, 14, 999.99),
    *[1, 1, 2, 3, 6, 7, 8] * 4,
]
CLASS_NAMES = [
    *(
        None,
        "",
        "Class ",
        "class 1",
        "Class1",
        "Class 2 ",
        "Special Class 1",
        "Class Class É",
    ),
    *["Class 1", "Class 2", "Class 7", "Form 3"] * 3,
]
GENDERS = [None, "", "U", "m", "M ", "é", "\U0001f600", "Ｍ", *"MF" * 6]
BIRTH_DATES = [
    *(None, None, "0001-01-01", "1900-01-01", "9999-12-31", "2014-06-01", "2015-06-01"),
    *(
        f"{year}-01-01"
        for year in (1984, 1985, 1989, 1990, 1994, 1995, 2004, 2008, 2009, 2012)
    ),
    *("1988-12-31", "2004-01-02", "2009-12-31", "2010-01-02", "2011-12-31"),
]
SCHOOL_TYPES = [None, 0, 3, 1, 1, 1, 2, 2]
STATUSES = [None, "", "r", "N ", "P", "T", "N", "N", "R", "R"]
SCHOOL_IDS = [None, -LONG_MAX - 1, LONG_MAX, 1, 1, 1, 1, 2, 3, 4, 5, 6]
STUDENT_IDS = [*[None] * 20, *[7] * 150, -LONG_MAX - 1, LONG_MAX, *range(-20, 280)]
STAFF_IDS = [*[None] * 3, *[7] * 20, LONG_MAX, *range(40)]
# The first timestamp falls in a daylight saving gap in some time zones.
TIMESTAMPS = [
    "2014-03-09 02:30:00",
    "2014-03-09 03:30:00",
    "2014-12-31 23:59:59.999999",
    "2015-01-01",
]
AGE_TEXTS = [
    *(None, "", " ", "N/A", "n/a", " N/A", "7.5", "ten"),
    *("１２", "9\n", "\t9", "+ 9", "--1", "1e1"),
    *(
        " 9",
        "+8",
        "07 ",
        "-1",
        "3",
        "4",
        "10",
        "24",
        "25",
        "32767",
        "32768",
        "-32768",
        "-32769",
    ),
    "0" * 30 + "5",
]
EXTRACT_FIELDS = [
    [
        *(
            "",
            "-0",
            str(LONG_MAX),
            str(LONG_MAX + 1),
            str(-LONG_MAX - 1),
            "+1",
            " 1",
            "１",
        ),
        *["42"] * 24,
    ],
    ["", "0", "2014.0", str(INT_MAX + 1), "2014\n", "-", *["2014", "02015"] * 9],
    ["", "-999.99", "1000", "8.155", ".5", "5.", "1e1", "007.1", *["8.15", "3"] * 9],
    ["", " ", '"Class, 1"', "Crèche", "x" * 3000, "Class\n1", "a|b", *["Class 1"] * 9],
    ["", "M", "F", "M "],
    [
        *(
            "",
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
            "1900-02-29",
            "2000-02-29",
            "2006-7-4",
        ),
        *("2006", "2006-13-01", "2006-01-01 ", "12006-01-01", *["2005-03-09"] * 16),
    ],
    ["", "1", "2", "-3", "Public", "1", "2"],
    ["", "N", "R ", "N\r"],
]
HEADINGS = [
    *(
        f"ISCED {level}"
        for level in ("02", "1", "2", "3", "24", "25", "34", "24+34", "25+35")
    ),
    *(
        None,
        "",
        "isced 1",
        "Grade 1",
        "Grade 2",
        "Grade 2 ",
        "GRADE 10",
        "grade grade é",
    ),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Generate every input table, deterministically for a given seed."""
    choose = random.Random(seed).choice

    def make_random_table(name: str, n_rows: int, **columns: Sequence) -> pa.Table:
        """Generate random rows and duplicate every tenth one. A range supplies sequential ids."""
        rows = [
            tuple(
                pool[i] if isinstance(pool, range) else choose(pool)
                for pool in columns.values()
            )
            for i in range(n_rows)
        ]
        return make_arrow_table(name, " ".join(columns), rows + rows[::10])

    record_columns = {
        "class_code": CLASS_CODES,
        "class_name": CLASS_NAMES,
        "gender": GENDERS,
        "dob": BIRTH_DATES,
        "school_type": SCHOOL_TYPES,
        "status": STATUSES,
        "school_id": SCHOOL_IDS,
    }
    cell_columns = {
        "school_id": [1, 1, LONG_MAX],
        "school_year": [-1, 2014],
        "sheet": ["A2", "A2", "A2", "a2", "", "007", "A/2=%"],
        "cell_row": [17, 18],
        "cell_col": [17, 17, 68, 5, 99],
    }
    rule_pools = ("abA", [None, *CLASS_CODES[:24]], CLASS_CODES, "XYx")
    cell_keys = sorted(
        {tuple(choose(values) for values in cell_columns.values()) for _ in range(120)}
    )
    lines = [
        None,
        "",
        "|" * 7,
        "student_id|",
        "student_id",
        "Student_id|||||||",
        "1;2014",
    ]
    lines += ["|".join(choose(values) for values in EXTRACT_FIELDS) for _ in range(300)]
    return {
        "enrolment": make_random_table(
            "enrolment",
            2000,
            student_id=STUDENT_IDS,
            school_year=YEARS,
            recorded_at=[None, *TIMESTAMPS],
            **record_columns,
        ),
        "assignments": make_random_table(
            "assignments",
            300,
            staff_id=STAFF_IDS,
            school_id=SCHOOL_IDS,
            school_year=YEARS,
            class_code=CLASS_CODES,
        ),
        "staff": make_random_table(
            "staff",
            70,
            staff_id=STAFF_IDS,
            gender=GENDERS,
            teaching_qual=[None, "y", "Y ", "N", "Y", "Y", "Y"],
            qual_level=[None, "Diploma", "diploma"],
            qual_name=[None, "", 'Arts, "Crafts"', "é" * 2500],
        ),
        "schools": make_random_table(
            "schools",
            14,
            school_id=SCHOOL_IDS,
            school_type=SCHOOL_TYPES,
            district=[None, "B", "a", "É", "B "],
        ),
        "class_levels": make_random_table(
            "class_levels", 40, class_code=CLASS_CODES, class_name=CLASS_NAMES
        ),
        "agewise_returns": make_random_table(
            "agewise_returns",
            1200,
            school_id=SCHOOL_IDS,
            school_year=YEARS,
            class_code=CLASS_CODES,
            class_name=CLASS_NAMES,
            age_text=AGE_TEXTS,
            male=[None, 0, -1, 1, 2**40],
            female=[None, 0, -1, 1, 3],
        ),
        "enrolment_changes": make_random_table(
            "enrolment_changes",
            200,
            change_id=range(150, -50, -1),
            changed_at=TIMESTAMPS,
            is_delete=[False, False, True],
            student_id=[7, 7, LONG_MAX, 9001, *range(30)],
            school_year=[1999, 2014, 2015],
            **record_columns,
        ),
        "enrolment_extract": make_arrow_table(
            "enrolment_extract",
            "line_id file_name raw_line",
            [
                (line_id, f"export {line_id % 3}.txt", line)
                for line_id, line in enumerate(lines)
            ],
        ),
        "headers": make_random_table(
            "headers",
            200,
            sheet=["A2", "A3", "A5", "A6", "A7", "A10", "A12", "a2"],
            header_text=HEADINGS,
            cell_col=[1, 17, 20, 23, 26],
        ),
        "stored_cells": make_arrow_table(
            "stored_cells",
            f"{' '.join(cell_columns)} cell_value",
            [(*key, choose([None, 0, 5, -5, 2**40])) for key in cell_keys],
        ),
        "cell_writes": make_random_table(
            "cell_writes",
            500,
            write_id=range(400, -100, -1),
            written_at=TIMESTAMPS,
            write_mode=["set", "add", "add", "SET", "note"],
            amount=[None, 0, 5, -5, 1, 2**40],
            **{**cell_columns, "school_year": [2014, 2014, 2015]},
        ),
        "level_rules": make_arrow_table(
            "level_rules",
            "rule_id scheme class_from class_to level_name",
            [(25 - i, *map(choose, rule_pools)) for i in range(30)]
            + [(LONG_MAX, "open", None, None, "All"), (99, "reversed", 6, 1, "Nobody")],
        ),
        "population": make_random_table(
            "population",
            600,
            area_id=range(600),
            school_year=YEARS[1:],
            age=list(range(25)),
            gender=GENDERS[1:],
            district=[None, "B", "a", "B ", "Nowhere"],
            residents=[None, 0, -3, 1, 40],
        ),
    }
