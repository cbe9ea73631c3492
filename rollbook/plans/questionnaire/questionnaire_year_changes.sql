SELECT 2014 AS school_year, *,
    10 * abs(n_change) >= previous_value
        AND n_change * n_change >= 9 * (previous_value + cell_value) AS needs_review
FROM (
    SELECT sheet, cell_row, cell_col,
        count(*) FILTER (school_year = 2013) AS previous_value,
        count(*) FILTER (school_year = 2014) AS cell_value,
        cell_value - previous_value AS n_change
    FROM ${counted_records}
    WHERE school_year IN (2013, 2014)
    GROUP BY sheet, cell_row, cell_col
)
