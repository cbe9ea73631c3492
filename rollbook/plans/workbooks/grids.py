"""Pivot cell tables into sheet grids and export them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.years import filter_years
from rollbook.sources.sinks import BY_YEAR_AND_SHEET, publish

# Template columns that contain numeric values.
VALUE_COLUMNS = (17, 20, 23, 26, 29, 32, 44, 47, 68)


def to_grid(
    cells: DataFrame, columns: Sequence[int] = VALUE_COLUMNS, sum_others: bool = True
) -> DataFrame:
    """Pivot cells to one row per sheet row, with a ``col_N`` for each of ``columns``.

    If ``sum_others`` is true, the remaining columns are summed into ``other_cols``. Works on any
    cell table: all columns except ``cell_col`` and ``cell_value`` form the row key.
    """
    agg_exprs = [
        f"sum(IF(cell_col = {col}, cell_value, NULL)) AS `col_{col}`" for col in columns
    ]
    if sum_others:
        column_list = ", ".join(map(str, columns))
        agg_exprs.append(
            f"sum(IF(cell_col IN ({column_list}), NULL, cell_value)) AS other_cols"
        )
    return cells.groupBy(*_get_row_key_columns(cells)).agg(*map(F.expr, agg_exprs))


def export_grids(cells: DataFrame, path: str) -> DataFrame:
    """Write the grids as sorted CSV files partitioned by year and sheet, and read them back."""
    sort_keys = dict.fromkeys([*BY_YEAR_AND_SHEET, *_get_row_key_columns(cells)])
    # Range partitioning gives each task few output directories and splits large sheets over tasks.
    # The aggregation reuses it, and group size is bounded by the number of columns in a sheet.
    grid = to_grid(cells.repartitionByRange(*sort_keys)).sortWithinPartitions(
        *sort_keys
    )
    # An empty partition value is read back as null, so restore empty sheet names.
    return publish(grid, path, BY_YEAR_AND_SHEET, file_format="csv").fillna(
        {"sheet": ""}
    )


def export_national_grids(cells: DataFrame, path: str, year: int) -> DataFrame:
    """Write a year's questionnaire as one CSV file per sheet and return the written cells.

    Every value keeps its own cell: the grids contain ``VALUE_COLUMNS`` plus any other columns in
    use, a set bounded by the template and the class codes. ``cells`` is read twice, so it should
    be materialised first.
    """
    used_columns = (col for (col,) in cells.select("cell_col").distinct().collect())
    columns = sorted({*VALUE_COLUMNS, *used_columns})
    grid = to_grid(cells.repartition(*BY_YEAR_AND_SHEET), columns, sum_others=False)
    grid = grid.sortWithinPartitions(*BY_YEAR_AND_SHEET, "cell_row")
    published = filter_years(
        publish(grid, path, BY_YEAR_AND_SHEET, [year], "csv"), year
    )
    stack_args = ", ".join(f"{col}, `col_{col}`" for col in columns)
    return published.selectExpr(
        *_get_row_key_columns(cells),
        f"stack({len(columns)}, {stack_args}) AS (cell_col, cell_value)",
    ).where("cell_value IS NOT NULL")


def _get_row_key_columns(cells: DataFrame) -> list[str]:
    return [name for name in cells.columns if name not in ("cell_col", "cell_value")]
