SELECT school_year, entry_level AS level,
    CASE WHEN age IS NULL THEN 'unknown' WHEN age < 4 THEN '<4' WHEN age > 18 THEN '>18'
         ELSE age::VARCHAR END AS age_band,
    sex, count(*) AS n,
    CASE WHEN age IS NULL THEN 34 WHEN age < 4 THEN 17 WHEN age > 18 THEN 33
         ELSE 14 + age END + if(sex = 'F', 20, 0) AS cell_row,
    if(entry_level = 'PRIMARY', 17, 23) AS cell_col
FROM ${described_students}
WHERE school_year = 2014 AND status = 'N' AND entry_level IS NOT NULL AND sex IS NOT NULL
GROUP BY ALL
