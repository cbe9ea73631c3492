SELECT school_year, sheet, cell_row, cell_col, count(*) AS cell_value
FROM ${counted_records}
GROUP BY ALL
