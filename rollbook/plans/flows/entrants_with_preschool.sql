WITH records AS (
    FROM ${described_students} WHERE student_id IS NOT NULL AND class_code IS NOT NULL
), entrants AS (
    SELECT student_id, min(school_year) AS school_year, max(sex) AS sex
    FROM records WHERE class_code = 1 AND status = 'N' GROUP BY student_id
), pasts AS (
    SELECT e.*, max(r.class_code) AS highest_before
    FROM entrants e
    LEFT JOIN records r ON r.student_id = e.student_id AND r.school_year < e.school_year
    GROUP BY ALL
)
SELECT school_year, sex, count(*) AS n_entrants, count(highest_before) AS n_with_preschool,
    CASE WHEN school_year > (SELECT min(school_year) FROM records)
        THEN n_with_preschool / n_entrants END AS preschool_share
FROM pasts
WHERE school_year IS NOT NULL AND sex IS NOT NULL AND coalesce(highest_before < 1, true)
GROUP BY school_year, sex
