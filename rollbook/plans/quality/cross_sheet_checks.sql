WITH students AS (FROM ${described_students} WHERE school_year IS NOT NULL AND sex IS NOT NULL)
SELECT school_id, school_year, level, sex,
    count(*) FILTER (NOT on_grade_sheet) AS n_by_sector,
    count(dob) FILTER (NOT on_grade_sheet) AS n_by_age,
    count(*) FILTER (on_grade_sheet) AS n_by_grade
FROM (
    SELECT *, student_level AS level, false AS on_grade_sheet
    FROM students WHERE student_level IN ('ISCED 1', 'ISCED 24')
    UNION ALL
    SELECT *, if(class_code <= 6, 'ISCED 1', 'ISCED 24'), true
    FROM students
    WHERE gender IN ('M', 'F') AND class_name LIKE '%Class %'
        AND (class_code <= 6 OR class_code >= 7)
)
GROUP BY ALL
HAVING n_by_sector <> n_by_age OR n_by_age <> n_by_grade
