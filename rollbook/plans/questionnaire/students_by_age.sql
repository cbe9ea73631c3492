SELECT *,
    (SELECT min(cell_col) FROM headers WHERE sheet = 'A3' AND header_text = level) AS cell_col
FROM (
    SELECT school_year, student_level AS level,
        CASE WHEN age < 2 THEN '<2' WHEN age > 29 THEN '>29' WHEN age > 24 THEN '25-29'
             ELSE age::VARCHAR END AS age_band,
        sex, count(*) AS n,
        CASE WHEN age < 2 THEN 17 WHEN age > 29 THEN 42 WHEN age > 24 THEN 41
             ELSE 16 + age END + if(sex = 'F', 29, 0) AS cell_row
    FROM ${described_students}
    WHERE school_year = 2014 AND student_level IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    GROUP BY ALL
)
