SELECT school_id, school_year, sheet, cell_row,
    max(cell_value) FILTER (cell_col = 17) AS col_17,
    max(cell_value) FILTER (cell_col = 20) AS col_20,
    max(cell_value) FILTER (cell_col = 23) AS col_23,
    max(cell_value) FILTER (cell_col = 26) AS col_26,
    max(cell_value) FILTER (cell_col = 29) AS col_29,
    max(cell_value) FILTER (cell_col = 32) AS col_32,
    max(cell_value) FILTER (cell_col = 44) AS col_44,
    max(cell_value) FILTER (cell_col = 47) AS col_47,
    max(cell_value) FILTER (cell_col = 68) AS col_68,
    (sum(cell_value) FILTER (cell_col NOT IN (17, 20, 23, 26, 29, 32, 44, 47, 68)))::BIGINT
        AS other_cols
FROM stored_cells
GROUP BY ALL
