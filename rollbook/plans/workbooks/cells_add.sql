SELECT school_id, school_year, sheet, cell_row, cell_col,
    if(added IS NULL, cell_value, coalesce(cell_value, 0) + added)::BIGINT AS cell_value,
    coalesce(n_writes, 0) AS n_writes
FROM stored_cells
FULL JOIN (
    SELECT school_id, school_year, sheet, cell_row, cell_col,
        sum(amount) AS added, count(*) AS n_writes
    FROM (SELECT DISTINCT * FROM cell_writes WHERE write_mode = 'add' AND amount IS NOT NULL)
    GROUP BY ALL
) USING (school_id, school_year, sheet, cell_row, cell_col)
