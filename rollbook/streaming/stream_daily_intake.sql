SELECT recorded_at::DATE AS entry_day, school_year, count(*) AS n_records,
    count(*) FILTER (student_id IS NULL OR class_code IS NULL OR gender IS NULL OR dob IS NULL)
        AS n_incomplete
FROM (SELECT DISTINCT * FROM enrolment WHERE recorded_at IS NOT NULL)
GROUP BY ALL
