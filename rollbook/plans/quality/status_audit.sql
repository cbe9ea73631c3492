WITH classes AS ${class_of_each_student}
SELECT e.school_year, if(status IN ('R', 'N'), status, 'other') AS declared,
    CASE WHEN e.class_code = p.class_code THEN 'repeated'
         WHEN e.class_code > p.class_code THEN 'promoted'
         WHEN e.class_code < p.class_code THEN 'demoted'
         WHEN first_year < e.school_year THEN 'returned' ELSE 'first_seen' END AS observed,
    count(*) AS n
FROM enrolment e
JOIN (SELECT student_id, min(school_year) AS first_year FROM classes GROUP BY ALL)
    USING (student_id)
LEFT JOIN classes p ON p.student_id = e.student_id AND p.school_year::BIGINT + 1 = e.school_year
WHERE e.school_year IS NOT NULL AND e.class_code IS NOT NULL
GROUP BY ALL
