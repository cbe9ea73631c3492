SELECT *,
    (SELECT min(cell_col) FROM headers WHERE sheet = 'A5' AND header_text = grade) AS cell_col
FROM (
    SELECT school_year, replace(class_name, 'Class', 'Grade') AS grade,
        CASE WHEN age IS NULL THEN 'unknown' WHEN age < 4 THEN '<4' WHEN age > 24 THEN '>24'
             ELSE age::VARCHAR END AS age_band,
        sex, count(*) AS n,
        CASE WHEN age IS NULL THEN 40 WHEN age < 4 THEN 17 WHEN age > 24 THEN 39
             ELSE 14 + age END + if(sex = 'F', 26, 0) AS cell_row
    FROM ${described_students}
    WHERE school_year = 2014 AND gender IN ('M', 'F')
        AND class_code <= 6 AND class_name LIKE '%Class %'
    GROUP BY ALL
)
