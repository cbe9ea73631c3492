-- The highest class of every student in every year.
SELECT student_id, school_year, max(class_code) AS class_code
FROM enrolment
WHERE student_id IS NOT NULL AND school_year IS NOT NULL AND class_code IS NOT NULL
GROUP BY ALL
