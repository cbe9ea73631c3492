SELECT student_id, count(*) AS n_rows,
    count(DISTINCT gender) AS n_genders, count(DISTINCT dob) AS n_dobs,
    first(gender ORDER BY gender_votes DESC, gender) AS best_gender,
    first(dob ORDER BY dob_votes DESC, dob) AS best_dob
FROM (
    SELECT *, count(gender) OVER (PARTITION BY student_id, gender) AS gender_votes,
        count(dob) OVER (PARTITION BY student_id, dob) AS dob_votes
    FROM enrolment
    WHERE student_id IS NOT NULL
)
GROUP BY ALL
HAVING n_genders > 1 OR n_dobs > 1
