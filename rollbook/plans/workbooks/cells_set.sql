SELECT school_id, school_year, sheet, cell_row, cell_col,
    if(write_id IS NULL, cell_value, amount) AS cell_value, write_id AS last_write_id
FROM stored_cells
FULL JOIN (
    FROM cell_writes
    WHERE write_mode = 'set'
    QUALIFY row_number() OVER (
        PARTITION BY school_id, school_year, sheet, cell_row, cell_col
        ORDER BY written_at DESC, write_id DESC
    ) = 1
) USING (school_id, school_year, sheet, cell_row, cell_col)
