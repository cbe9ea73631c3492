SELECT school_year, coalesce(student_level, 'ALL') AS level, coalesce(s.sector, 'ALL') AS sector,
    coalesce(s.sex, 'ALL') AS sex, count(*) AS n_rows, count(DISTINCT student_id) AS n_students
FROM ${described_students} s
WHERE school_year IS NOT NULL AND student_level IS NOT NULL AND gender IS NOT NULL
GROUP BY school_year, CUBE (student_level, s.sector, s.sex)
