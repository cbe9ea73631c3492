SELECT school_id, school_year, stage_level AS level,
    count(DISTINCT student_id) AS n_students, count(DISTINCT staff_id) AS n_teachers,
    count(DISTINCT staff_id) FILTER (is_qualified) AS n_qualified,
    n_students / nullif(n_teachers, 0) AS per_teacher,
    n_students / nullif(n_qualified, 0) AS per_qualified
FROM (FROM ${described_students} UNION ALL BY NAME FROM ${described_assignments})
WHERE school_id IS NOT NULL AND school_year IS NOT NULL
    AND coalesce(student_id, staff_id) IS NOT NULL
GROUP BY school_id, school_year, stage_level
