-- The school of every student's latest record in every year.
SELECT student_id, school_year,
    first(school_id ORDER BY recorded_at DESC NULLS LAST, school_id DESC) AS school_id
FROM enrolment
WHERE student_id IS NOT NULL AND school_year IS NOT NULL AND school_id IS NOT NULL
GROUP BY ALL
