WITH students AS (FROM ${described_students} WHERE school_year = 2014)
SELECT school_year, level, class_code, sex, count(*) AS n,
    if(sex = 'M', 17, 18) AS cell_row,
    CASE level WHEN 'ISCED 1' THEN 14 + trunc(3 * class_code)::INT
               WHEN 'ISCED 2' THEN 23 + trunc(3 * class_code)::INT ELSE 68 END AS cell_col
FROM students
JOIN (SELECT DISTINCT student_id, broad_level AS level FROM students) USING (student_id)
WHERE status = 'R' AND level IS NOT NULL AND sex IS NOT NULL AND class_code IS NOT NULL
GROUP BY ALL
