WITH careers AS (
    SELECT *, min(school_year) OVER (PARTITION BY student_id) AS first_year,
        max(school_year) OVER (PARTITION BY student_id) AS last_year
    FROM enrolment
    WHERE student_id IS NOT NULL AND school_year IS NOT NULL
), leavers AS (
    SELECT school_id, dob, gender, last_year::BIGINT + 1 AS first_year,
        min(student_id) AS old_student_id
    FROM careers WHERE school_year = last_year GROUP BY ALL HAVING count(DISTINCT student_id) = 1
), newcomers AS (
    SELECT school_id, dob, gender, first_year, min(student_id) AS new_student_id
    FROM careers WHERE school_year = first_year GROUP BY ALL HAVING count(DISTINCT student_id) = 1
)
SELECT DISTINCT old_student_id, new_student_id, newcomers.first_year AS school_year
FROM leavers JOIN newcomers USING (school_id, dob, gender, first_year)
