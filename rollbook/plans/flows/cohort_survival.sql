WITH classes AS ${class_of_each_student},
cohorts AS (
    SELECT student_id, min(school_year) AS cohort_year
    FROM enrolment
    WHERE student_id IS NOT NULL AND class_code = 1 AND status = 'N'
    GROUP BY ALL
)
SELECT cohort_year, school_year, count(*) AS cohort_size, count(class_code) AS n_enrolled,
    count(*) FILTER (class_code >= 1 + school_year::BIGINT - cohort_year) AS n_on_time,
    n_enrolled / cohort_size AS survival
FROM cohorts
JOIN (SELECT DISTINCT school_year FROM classes) ON school_year >= cohort_year
LEFT JOIN classes USING (student_id, school_year)
GROUP BY cohort_year, school_year
