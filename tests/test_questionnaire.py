"""Test questionnaire publishing and check the output against hand-calculated values."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rollbook.plans.exploration import jobs as exploration
from rollbook.plans.questionnaire import jobs, ledger, reports, template
from rollbook.plans.returns import agewise
from rollbook.sources.schemas import SchemaMismatch
from rollbook.sources.tables import read_tables
from tests.support import (
    make_arrow_table,
    assert_rows,
    list_data_files,
    collect_rows,
    get_sample_folder,
    table,
    write_source,
)
from tests.tiny_system import (
    CELL_COLUMNS,
    CORRECTED_CELLS,
    LITERAL_CELLS,
    REJECTS,
    STUDENT_COLUMNS,
    STUDENTS,
    to_cell_rows,
    make_tiny_tables,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("tiny"), make_tiny_tables())


@pytest.fixture
def no_headers():
    return table("headers", "", [])


def test_export_writes_expected_cells_and_rejects(spark, source, tmp_path):
    cells = jobs.questionnaire_export(spark, source, 2014, str(tmp_path))

    assert_rows(cells, CELL_COLUMNS, to_cell_rows(CORRECTED_CELLS))
    assert_rows(spark.read.parquet(f"{tmp_path}/rejects"), "sheet reason n", REJECTS)
    sheet_partitions = {
        folder.name for folder in (tmp_path / "cells/school_year=2014").iterdir()
    }
    assert sheet_partitions == {f"sheet={sheet}" for sheet in CORRECTED_CELLS}


def test_literal_export_writes_to_separate_directory(spark, source, tmp_path):
    cells = jobs.questionnaire_export_literal(spark, source, 2014, str(tmp_path))

    assert_rows(cells, CELL_COLUMNS, to_cell_rows(LITERAL_CELLS))
    assert [folder.name for folder in tmp_path.iterdir()] == ["literal"]


def test_rerun_fully_overwrites_only_target_year_partition(spark, source, tmp_path):
    target = tmp_path / "out"
    jobs.questionnaire_backfill(spark, source, str(target))
    files_2013 = list_data_files(target / "cells/school_year=2013")
    one_student = [(1, 2014, 1, "Special Class 1", "M", "2008-01-01", 1, "P")]

    revised_source = write_source(tmp_path / "revised", make_tiny_tables(one_student))
    cells = jobs.questionnaire_export(spark, revised_source, 2014, str(target))

    teacher_cells = {sheet: CORRECTED_CELLS[sheet] for sheet in ("A10", "A12")}
    student_cells = {"A2": [(17, 20, 1)], "A3": [(22, 20, 1)]}
    assert_rows(cells, CELL_COLUMNS, to_cell_rows(student_cells | teacher_cells))
    unplaced_df = spark.read.parquet(f"{target}/unplaced")
    assert_rows(unplaced_df, "sheet label n", [("A5", "Special Grade 1", 1)])
    assert (
        files_2013 and list_data_files(target / "cells/school_year=2013") == files_2013
    )


def test_backfill_skips_completed_years_and_reruns_interrupted_year(
    spark, source, tmp_path, monkeypatch
):
    original_publish = jobs.publish

    def fail_on_2014_rejects(df, path, *args, **kwargs):
        if Path(path).name == "rejects" and kwargs["years"] == [2014]:
            raise InterruptedError
        return original_publish(df, path, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "publish", fail_on_2014_rejects)
        jobs.questionnaire_backfill(spark, source, str(tmp_path), years_per_pass=1)
    assert [file.name for file in tmp_path.glob("complete/[0-9]*")] == ["2013.json"]
    files_2013 = list_data_files(tmp_path / "cells/school_year=2013")

    cells = jobs.questionnaire_backfill(spark, source, str(tmp_path))

    assert list_data_files(tmp_path / "cells/school_year=2013") == files_2013
    assert_rows(
        cells.where("school_year = 2014"), CELL_COLUMNS, to_cell_rows(CORRECTED_CELLS)
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/rejects"), "sheet reason n", REJECTS)


@pytest.mark.parametrize("shift", [0, 1, -30])
def test_grid_export_writes_each_value_to_separate_cell(spark, tmp_path, shift):
    fractional_class_rows = [
        (20, 2014, code, "Mixed", "F", None, 2, "R") for code in (1.5, 7.5, 7.5)
    ]
    tables = make_tiny_tables(STUDENTS + fractional_class_rows)
    shifted_cols = pc.add(tables["headers"]["cell_col"], pa.scalar(shift, pa.int32()))
    tables["headers"] = tables["headers"].set_column(2, "cell_col", shifted_cols)
    source = write_source(tmp_path / "source", tables)

    cells = jobs.questionnaire_grid_export(spark, source, 2014, str(tmp_path))

    extra_cells = {"A7": [(18, 18, 1), (18, 45, 2)], "A2": [(22, 20, 1), (22, 23, 2)]}
    expected = [
        (sheet, row, col if sheet in ("A7", "A8") else col + shift, value)
        for sheet, row, col, value in to_cell_rows(CORRECTED_CELLS)
        + to_cell_rows(extra_cells)
    ]
    assert_rows(cells, CELL_COLUMNS, expected)
    csv_cells = [
        (file.parent.name[6:], int(record["cell_row"]), int(header[4:]), int(value))
        for file in tmp_path.glob("questionnaire_grids/school_year=2014/*/*.csv")
        for record in csv.DictReader(file.read_text().splitlines())
        for header, value in record.items()
        if value and header != "cell_row"
    ]
    assert sorted(csv_cells) == sorted(expected)


def test_cells_are_split_by_district_and_sum_to_national_totals(spark, tmp_path):
    tables = make_tiny_tables()
    school_ids = pa.array([1] * 6 + [2] * 3 + [None] * 3, pa.int64())
    tables["enrolment"] = tables["enrolment"].set_column(8, "school_id", school_ids)
    school_rows = [(1, 1, "North"), (2, 2, "South")]
    tables["schools"] = make_arrow_table(
        "schools", "school_id school_type district", school_rows
    )

    cells = jobs.district_questionnaires(spark, write_source(tmp_path, tables), 2014)

    assert_rows(
        cells.where("sheet IN ('A7', 'A12')"),
        f"district {CELL_COLUMNS}",
        [
            ("North", "A7", 17, 17, 1),
            ("South", "A7", 18, 47, 1),
            (None, "A7", 17, 68, 1),
        ]
        + [
            ("North", "A12", 17, 20, 2),
            ("North", "A12", 18, 23, 1),
            ("North", "A12", 18, 29, 1),
        ]
        + [("South", "A12", 18, 26, 1), ("South", "A12", 18, 29, 1)],
    )
    national_totals = cells.groupBy("sheet", "cell_row", "cell_col").sum("cell_value")
    assert_rows(national_totals, "*", to_cell_rows(CORRECTED_CELLS))


def test_release_merges_extract_applies_changes_and_deduplicates_students(
    spark, tmp_path
):
    wrong_class = (3, 2014, 9, "Form 3", *STUDENTS[3][4:])
    to_delete = (30, *STUDENTS[1][1:])
    null_id = (None, *STUDENTS[1][1:])
    tables = make_tiny_tables(
        [*STUDENTS[1:3], wrong_class, *STUDENTS[4:] * 2, to_delete, null_id]
    )
    extract_lines = [
        (1, "a.txt", "1|2014|0.1|K1|M|2013-01-01|1|N"),
        (2, "a.txt", "1|2014|cut"),
    ]
    tables["enrolment_extract"] = make_arrow_table(
        "enrolment_extract", "line_id file_name raw_line", extract_lines
    )
    tables["enrolment_changes"] = make_arrow_table(
        "enrolment_changes",
        f"change_id is_delete {STUDENT_COLUMNS}",
        [(1, False, *STUDENTS[3]), (2, True, *to_delete)],
        changed_at="2014-05-01",
    )
    source = write_source(tmp_path / "source", tables)
    release_dir = tmp_path / "release"
    jobs.census_release(spark, source, 2013, str(tmp_path))
    files_2013 = list_data_files(release_dir)

    cells = jobs.census_release(spark, source, 2014, str(tmp_path))

    def read_output(name):
        return spark.read.parquet(f"{release_dir}/{name}/school_year=2014")

    assert_rows(cells, CELL_COLUMNS, to_cell_rows(CORRECTED_CELLS))
    assert_rows(read_output("register"), "student_id", zip(range(1, 12)))
    assert_rows(read_output("rejects"), "sheet reason n", REJECTS)
    assert_rows(read_output("unidentified"), "student_id", [(None,)])
    assert_rows(
        read_output("extract_quarantine"),
        "raw_line verdict",
        [("1|2014|cut", "field_count")],
    )
    assert files_2013 < list_data_files(release_dir)


def test_export_fails_before_writing_on_schema_mismatch(spark, tmp_path):
    tables = make_tiny_tables()
    tables["staff"] = tables["staff"].drop_columns("teaching_qual")
    source = write_source(tmp_path / "source", tables)

    with pytest.raises(SchemaMismatch, match="staff .* teaching_qual is missing"):
        jobs.questionnaire_export(spark, source, 2014, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_single_sheet_job_logs_skipped_records(spark, source, caplog):
    counts = jobs.students_by_age(spark, source, 2014)

    reasons = ("null_age", "null_sex", "unmapped_level")
    expected_messages = [
        f"sheet A3 of 2014 skips 1 records: {reason}" for reason in reasons
    ]
    assert sorted(caplog.messages) == expected_messages
    students_2014 = [student for student in STUDENTS if student[1] == 2014]
    assert sum(row.n for row in counts.collect()) + len(reasons) == len(students_2014)


def test_renamed_class_is_double_counted_only_in_literal_report(no_headers):
    rows = [(2013, "Year 1"), (2014, "Class 1")]
    enrolment = table(
        "enrolment", "school_year class_name", rows, class_code=1, gender="F"
    )

    assert_rows(
        reports.students_by_sector(enrolment, no_headers, 2014).counts(), "n", [(1,)]
    )
    literal_report = reports.students_by_sector_literal(enrolment, no_headers, 2014)
    assert_rows(literal_report.counts(), "n cell_col", [(2, None)])


def test_repeater_in_two_levels_is_counted_in_both_only_in_literal_report():
    rows = [(6, "R"), (7, "P")]
    enrolment = table(
        "enrolment",
        "class_code status",
        rows,
        student_id=1,
        school_year=2014,
        gender="M",
    )

    corrected_counts = reports.repeaters_by_grade(enrolment, 2014).counts()
    literal_counts = reports.repeaters_by_grade_literal(enrolment, 2014).counts()
    assert_rows(corrected_counts, "level cell_col n", [("ISCED 1", 32, 1)])
    assert_rows(
        literal_counts, "level cell_col n", [("ISCED 1", 32, 1), ("ISCED 2", 41, 1)]
    )


def test_literal_report_counts_hot_placeholder_id_without_row_explosion(no_headers):
    n_copies = 2_000_000
    rows = [(1, 2014, 1, "M", "2008-01-01")]
    enrolment = table("enrolment", "student_id school_year class_code gender dob", rows)
    enrolment = enrolment.selectExpr(
        "*", f"explode(sequence(1, {n_copies} * student_id))"
    )

    report = reports.students_by_age_literal(enrolment, no_headers, 2014)
    assert_rows(report.counts(), "n", [(n_copies**2,)])


def test_check_headers_matches_exactly_and_flags_shadowed_and_duplicate_headers():
    headers = table(
        "headers",
        "header_text cell_col",
        [
            ("ISCED 24+34", 3),
            ("ISCED 2", 5),
            ("ISCED 1", 7),
            ("ISCED 1", 9),
            ("ISCED 24+34", 3),
        ],
        sheet="A10",
    )

    checks_df = template.check_headers(table("enrolment", "", []), headers).where(
        "sheet = 'A10'"
    )
    assert_rows(
        checks_df.where("verdict != 'missing'"),
        "label cell_col verdict",
        [
            ("ISCED 24+34", 3, "ok"),
            ("ISCED 2", 5, "shadowed"),
            ("ISCED 1", 7, "repeated"),
        ],
    )


def test_grade_sheets_from_agewise_table_match_record_level_results(spark, source):
    enrolment, headers = read_tables(spark, source, "enrolment", "headers")

    ledger_df = agewise.build_grade_sheet_ledger(
        agewise.build_from_register(enrolment, 2014), headers
    )
    expected = {sheet: CORRECTED_CELLS[sheet] for sheet in ("A5", "A6")}
    assert_rows(ledger.cells(ledger_df), CELL_COLUMNS, to_cell_rows(expected))
    repeaters = agewise.build_from_register(enrolment, 2014, status="R")
    assert_rows(repeaters, "age_text", [("6",), ("N/A",), ("26",), ("33",)])


def test_secondary_teacher_totals_match_across_isced_groupings(spark):
    tables = read_tables(
        spark, get_sample_folder("sf0.001"), "assignments", "staff", "headers"
    )
    counts = reports.qualified_teachers(*tables, range(2010, 2017)).counts()

    totals = dict(list(collect_rows(counts.groupBy("level_group").sum("n"))))
    assert (
        totals["ISCED 2"] + totals["ISCED 3"]
        == totals["ISCED 24+34"] + totals["ISCED 25+35"]
    )


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (exploration.stage_enrolment_by_type, ["level"]),
        (exploration.class_age_crosstab, ["class_code", "class_name", "age"]),
        (exploration.class_age_crosstab_literal, ["class_code", "class_name", "age"]),
        (exploration.new_entrants_by_class, ["class_code"]),
        (exploration.new_entrants_by_class_literal, ["class_code"]),
    ],
)
def test_standalone_query_results_are_sorted_nulls_first(
    spark, awkward_source, job, order
):
    rows = job(spark, awkward_source).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in order] for row in rows
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
