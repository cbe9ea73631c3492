SELECT *,
    (SELECT min(cell_col) FROM headers WHERE sheet = 'A6' AND header_text = grade) AS cell_col
FROM (
    SELECT school_year, 'Grade ' || (trunc(class_code)::INT - 6) AS grade,
        CASE WHEN age IS NULL THEN 'unknown' WHEN age < 10 THEN '<10' WHEN age > 24 THEN '>24'
             ELSE age::VARCHAR END AS age_band,
        sex, count(*) AS n,
        CASE WHEN age IS NULL THEN 34 WHEN age < 10 THEN 17 WHEN age > 24 THEN 33
             ELSE 8 + age END + if(sex = 'F', 20, 0) AS cell_row
    FROM ${described_students}
    WHERE school_year = 2014 AND gender IN ('M', 'F')
        AND class_code >= 7 AND class_name LIKE '%Class %'
    GROUP BY ALL
)
