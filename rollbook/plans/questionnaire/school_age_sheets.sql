SELECT school_id, school_year, level, cell_row,
    (SELECT min(cell_col) FROM headers WHERE sheet = 'A3' AND header_text = level) AS cell_col,
    cell_value
FROM (
    SELECT school_id, school_year, student_level AS level,
        CASE WHEN age < 2 THEN 17 WHEN age > 29 THEN 42 WHEN age > 24 THEN 41
             ELSE 16 + age END + if(sex = 'F', 29, 0) AS cell_row,
        count(*) AS cell_value
    FROM ${described_students}
    WHERE student_level IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    GROUP BY ALL
)
