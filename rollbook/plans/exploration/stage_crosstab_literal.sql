WITH students AS (FROM ${described_students} WHERE school_year = 2015)
SELECT school_year, level,
    count(*) FILTER (gender = 'M') AS male, count(*) FILTER (gender = 'F') AS female
FROM students
JOIN (SELECT DISTINCT student_id, stage_level AS level FROM students) USING (student_id)
GROUP BY ALL
