SELECT school_year, level,
    CASE WHEN age IS NULL THEN 'unknown' WHEN age < 2 THEN '<2' WHEN age > 24 THEN '>24'
         ELSE age::VARCHAR END AS age_band,
    sex, count(*) AS n,
    CASE WHEN age IS NULL THEN 34 WHEN age < 2 THEN 17 WHEN age > 24 THEN 33
         ELSE 14 + age END + if(sex = 'F', 20, 0) AS cell_row,
    if(level = 'PRIMARY', 17, 23) AS cell_col
FROM ${records_at_every_age}
JOIN (SELECT DISTINCT student_id, school_year, entry_level AS level FROM ${described_students})
    USING (student_id, school_year)
WHERE school_year = 2014 AND status = 'N' AND level IS NOT NULL AND sex IS NOT NULL
GROUP BY ALL
