SELECT district, school_year, sheet, cell_row, cell_col, count(*) AS cell_value
FROM ${counted_records}
LEFT JOIN (SELECT school_id, min(district) AS district FROM schools GROUP BY ALL) USING (school_id)
WHERE school_year = 2014
GROUP BY ALL
