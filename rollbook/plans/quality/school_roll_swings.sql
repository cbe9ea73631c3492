WITH rolls AS (
    SELECT school_id, school_year::BIGINT AS year, count(DISTINCT student_id) AS n
    FROM enrolment
    WHERE student_id IS NOT NULL AND school_id IS NOT NULL AND school_year IS NOT NULL
    GROUP BY ALL
)
SELECT school_id, year::INT AS school_year,
    coalesce(earlier.n, 0) AS previous_roll, coalesce(later.n, 0) AS roll,
    (roll - previous_roll) / nullif(previous_roll, 0) AS growth
FROM rolls later
FULL JOIN (SELECT school_id, year + 1 AS year, n FROM rolls) earlier USING (school_id, year)
WHERE year IN (SELECT year FROM rolls) AND year - 1 IN (SELECT year FROM rolls)
    AND abs(roll - previous_roll) >= 10 AND 4 * abs(roll - previous_roll) >= previous_roll
