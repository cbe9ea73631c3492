WITH students AS ${described_students},
teachers AS (FROM ${described_assignments} JOIN staff USING (staff_id)),
candidates (school_year, sheet, gender, level, other_reason) AS (
    SELECT school_year, 'A2', gender, student_level, NULL FROM students
    UNION ALL
    SELECT school_year, 'A3', gender, student_level, if(dob IS NULL, 'null_age', NULL) FROM students
    UNION ALL
    SELECT school_year, 'A7', gender, broad_level, NULL
    FROM students WHERE status = 'R' AND broad_level IS NOT NULL
    UNION ALL
    SELECT school_year, 'A8', gender, entry_level, NULL
    FROM students WHERE status = 'N' AND entry_level IS NOT NULL
    UNION ALL
    SELECT school_year, 'A10', gender, teacher_level,
        if(school_type IN (1, 2), NULL, 'unknown_sector')
    FROM teachers LEFT JOIN schools USING (school_id) WHERE gender IN ('M', 'F')
    UNION ALL
    SELECT school_year, 'A12', gender, teacher_level, NULL FROM teachers WHERE teaching_qual = 'Y'
)
SELECT school_year, sheet,
    CASE WHEN gender IS NULL THEN 'null_sex' WHEN level IS NULL THEN 'unmapped_level'
         ELSE other_reason END AS reason,
    count(*) AS n
FROM candidates
WHERE school_year = 2014 AND reason IS NOT NULL
GROUP BY ALL
