SELECT school_id, school_year, class_code,
    count(DISTINCT student_id) AS n_students, count(DISTINCT staff_id) AS n_teachers,
    CASE WHEN n_students > 0 AND n_teachers = 0 THEN 'no_teacher'
         WHEN n_students > 0 AND NOT bool_or(is_qualified) THEN 'no_qualified_teacher'
         WHEN n_students = 0 AND n_teachers > 0 THEN 'no_students' END AS gap
FROM (FROM enrolment UNION ALL BY NAME FROM ${described_assignments})
WHERE school_id IS NOT NULL AND school_year IS NOT NULL AND class_code IS NOT NULL
GROUP BY school_id, school_year, class_code
HAVING gap IS NOT NULL
