"""Boundary-value tests for the row-level rules."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from rollbook.functions import ages, codes, grades, levels, parsing
from rollbook.functions.catalog import register_functions
from rollbook.functions.text import ascii_lower, string_array
from rollbook.sources import schemas


@pytest.fixture
def check(spark):
    """Return a helper that casts string inputs and checks a SQL expression of ``x`` on each."""

    def assert_values(expression, input_type, expected):
        inputs = f"CAST({string_array(expected)} AS ARRAY<{input_type}>)"
        (values,) = spark.sql(f"SELECT transform({inputs}, x -> {expression})").first()
        assert dict(zip(expected, values, strict=True)) == expected

    return assert_values


# Expected (student, teacher, broad, entry, stage) levels by class code.
LEVELS = {
    None: (None, None, None, None, None),
    "-1": ("ISCED 02", "ISCED 02", None, None, "PRESCHOOL"),
    "0.99": ("ISCED 02", "ISCED 02", None, None, "PRESCHOOL"),
    "1": ("ISCED 1", "ISCED 1", "ISCED 1", "PRIMARY", "PRIMARY"),
    "6": ("ISCED 1", "ISCED 1", "ISCED 1", "PRIMARY", "PRIMARY"),
    "6.5": (None, None, None, None, None),
    "7": ("ISCED 24", "ISCED 24", "ISCED 2", "LOWER SECONDARY", "LOWER SECONDARY"),
    "8": ("ISCED 24", "ISCED 24", "ISCED 2", "LOWER SECONDARY", "LOWER SECONDARY"),
    "8.1": ("ISCED 25", "ISCED 25", None, None, None),
    "8.15": (None, "ISCED 25", None, None, None),
    "8.2": ("ISCED 25", "ISCED 25", None, None, None),
    "8.5": (None, None, None, None, None),
    "9": ("ISCED 34", "ISCED 34", "ISCED 3", None, "UPPER SECONDARY"),
    "10.1": ("ISCED 35", "ISCED 35", "ISCED 3", None, "UPPER SECONDARY"),
    "10.15": ("ISCED 34", "ISCED 35", "ISCED 3", None, "UPPER SECONDARY"),
    "10.2": ("ISCED 35", "ISCED 35", "ISCED 3", None, "UPPER SECONDARY"),
    "10.3": ("ISCED 34", "ISCED 34", "ISCED 3", None, "UPPER SECONDARY"),
    "13": ("ISCED 34", "ISCED 34", "ISCED 3", None, "UPPER SECONDARY"),
    "13.1": (None, None, None, None, None),
}


@pytest.mark.parametrize(("index", "name"), list(enumerate(levels.SCHEMES)))
def test_level_schemes(check, index, name):
    expected = {code: row[index] for code, row in LEVELS.items()}
    check(levels.SCHEMES[name].level("x"), "DECIMAL(5, 2)", expected)


def test_custom_scheme_uses_first_matching_rule_and_escapes_labels(check):
    scheme = levels.LevelScheme(
        levels.level_in("l'an \\ 1", "2"), levels.between("rest", "1", "3")
    )
    check(
        scheme.level("x"), "DECIMAL(5, 2)", {"2": "l'an \\ 1", "3": "rest", "4": None}
    )


def test_secondary_levels_map_to_two_groups(check):
    expected = {
        "ISCED 1": ["ISCED 1"],
        "ISCED 35": ["ISCED 3", "ISCED 25+35"],
        None: None,
    }
    check(levels.level_groups("x"), "STRING", expected)


def test_age_is_whole_julian_years_truncated_toward_zero(check):
    expected = {
        "2008-01-01": 6,
        "2009-01-01": 4,
        "2014-06-01": 0,
        "2015-06-01": -1,
        None: None,
    }
    check(ages.census_age("x", "2014"), "DATE", expected)


def test_age_counts_hour_boundaries_for_birth_timestamps(check):
    expected = {"2012-12-31 18:30": 1, "2012-12-31 19:00": 0}
    check(ages.census_age("x", "2014"), "TIMESTAMP_NTZ", expected)


def test_age_is_null_for_out_of_range_year(check):
    expected = {"0": None, "10000": None, "2147483647": None, "2014": 14}
    check(ages.census_age("DATE'2000-01-01'", "x"), "INT", expected)


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            ages.ALL_STUDENT_AGES,
            {
                "-1": ("<2", 0),
                "1": ("<2", 0),
                "2": ("2", 1),
                "24": ("24", 23),
                "25": ("25-29", 24),
            }
            | {"29": ("25-29", 24), "30": (">29", 25), None: (None, None)},
        ),
        (
            ages.PRIMARY_AGES,
            {"3": ("<4", 0), "4": ("4", 1), "24": ("24", 21), "25": (">24", 22)}
            | {None: ("unknown", 23)},
        ),
        (
            ages.LOWER_SECONDARY_AGES,
            {
                "9": ("<10", 0),
                "10": ("10", 1),
                "25": (">24", 16),
                None: ("unknown", 17),
            },
        ),
        (
            ages.ENTRANT_AGES,
            {
                "3": ("<4", 0),
                "18": ("18", 15),
                "19": (">18", 16),
                None: ("unknown", 17),
            },
        ),
    ],
)
def test_age_bands(check, bands, expected):
    check(f"struct({bands.label('x')}, {bands.position('x')})", "INT", expected)


def test_code_mappings_use_exact_matching(check):
    check(
        codes.sex("x"),
        "STRING",
        {"M": "M", "F": "F", "m": "F", "M ": "F", "": "F", None: None},
    )
    check(
        codes.student_sector("x"),
        "INT",
        {"1": "Public", "3": "Private", None: "Private"},
    )
    check(
        codes.teacher_sector("x"),
        "INT",
        {"1": "PUBLIC", "2": "PRIVATE", "3": None, None: None},
    )


def test_grade_sheets_include_only_general_classes(check):
    expected_by_name = {
        "Class 1": True,
        "Special Class 1": True,
        "class 1": False,
        "Class1": False,
    }
    check(grades.is_primary_grade("-1", "x"), "STRING", expected_by_name)
    is_secondary = grades.is_lower_secondary_grade("x", "'Class 7'")
    check(is_secondary, "DECIMAL(5, 2)", {"6.5": False, "14": True})
    check(grades.primary_grade("x"), "STRING", {"Class Class 1 ": "Grade Grade 1 "})
    check(
        grades.lower_secondary_grade("x"),
        "DECIMAL(5, 2)",
        {"7.99": "Grade 1", "8": "Grade 2"},
    )


def test_parses_and_validates_age_strings(check):
    valid = {" 9": 9, "+8": 8, "07": 7, "-32768": -32768, "N/A": None, None: None}
    invalid = ["", "n/a", "7.5", "32768", "１２", "9\n", "\t9"]
    check(parsing.parse_age("x"), "STRING", valid | dict.fromkeys(invalid))
    check(
        parsing.is_valid_age("x"),
        "STRING",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            schemas.INT,
            {"-007": -7, "2147483647": 2**31 - 1},
            ["+1", " 1", "1.0", "2147483648", ""],
        ),
        (
            schemas.CLASS_CODE,
            {"-999.9": Decimal("-999.9")},
            ["8.155", "1000", ".5", "5.", "1e1"],
        ),
        (
            schemas.DATE,
            {"2000-02-29": date(2000, 2, 29)},
            ["1900-02-29", "0000-01-01", "2006-7-4"],
        ),
        (schemas.TEXT, {" a ": " a "}, [""]),
    ],
)
def test_strict_parsing(check, data_type, valid, invalid):
    check(
        parsing.parse_strict("x", data_type), "STRING", valid | dict.fromkeys(invalid)
    )


def test_ascii_lower_preserves_accented_characters(check):
    check(ascii_lower("x"), "STRING", {"GRADE É": "grade É"})


def test_registered_functions_are_callable_from_sql(spark):
    register_functions(spark)
    row = spark.sql("""
        SELECT teacher_level(code), level_groups(teacher_level(code)), census_sex(gender),
            student_age_band(census_age(dob, 2014)), lower_secondary_grade(code)
        FROM VALUES (8.15, 'U', DATE'1987-06-01') AS students (code, gender, dob)
        """).first()
    assert tuple(row) == (
        "ISCED 25",
        ["ISCED 2", "ISCED 25+35"],
        "F",
        "25-29",
        "Grade 2",
    )
