WITH edits AS (
    SELECT *, count(*) FILTER (write_mode = 'set') OVER (
        PARTITION BY school_id, school_year, sheet, cell_row, cell_col
        ORDER BY written_at, write_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS later_sets
    FROM (SELECT DISTINCT * FROM cell_writes)
    WHERE write_mode = 'set' OR (write_mode = 'add' AND amount IS NOT NULL)
), effects AS (
    SELECT school_id, school_year, sheet, cell_row, cell_col,
        bool_or(write_mode = 'set') AS is_overwritten, sum(amount)::BIGINT AS total
    FROM edits WHERE later_sets = 0 GROUP BY ALL
)
SELECT school_id, school_year, sheet, cell_row, cell_col,
    CASE WHEN is_overwritten THEN total WHEN NOT is_overwritten THEN coalesce(cell_value, 0) + total
         ELSE cell_value END AS cell_value
FROM stored_cells FULL JOIN effects USING (school_id, school_year, sheet, cell_row, cell_col)
