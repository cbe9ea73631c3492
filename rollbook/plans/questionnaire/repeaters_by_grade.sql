SELECT school_year, broad_level AS level, class_code, sex, count(*) AS n,
    if(sex = 'M', 17, 18) AS cell_row,
    CASE broad_level WHEN 'ISCED 1' THEN 14 + trunc(3 * class_code)::INT
                     WHEN 'ISCED 2' THEN 23 + trunc(3 * class_code)::INT ELSE 68 END AS cell_col
FROM ${described_students}
WHERE school_year = 2014 AND status = 'R' AND broad_level IS NOT NULL AND sex IS NOT NULL
GROUP BY ALL
