WITH RECURSIVE places AS MATERIALIZED (
    SELECT student_id, school_year::BIGINT AS year,
        max({'class_code': class_code, 'school_id': school_id}) AS place
    FROM enrolment
    WHERE student_id IS NOT NULL AND school_year IS NOT NULL
        AND school_id IS NOT NULL AND class_code IS NOT NULL
    GROUP BY ALL
), base_years AS MATERIALIZED (
    SELECT DISTINCT year FROM places WHERE year + 1 IN (SELECT year FROM places)
), rates AS MATERIALIZED (
    SELECT a.place, b.place AS next_place,
        count(*) / sum(count(*)) OVER (PARTITION BY a.place) AS rate
    FROM places a LEFT JOIN places b ON b.student_id = a.student_id AND b.year = a.year + 1
    WHERE a.year IN (FROM base_years)
    GROUP BY a.place, b.place
), intake AS MATERIALIZED (
    SELECT place, count(*) / (SELECT count(*) FROM base_years) AS amount
    FROM places b ANTI JOIN places a ON b.student_id = a.student_id AND b.year = a.year + 1
    WHERE year - 1 IN (FROM base_years)
    GROUP BY place
), waves (step, place, amount) AS (
    -- The present students and each year's intake move on independently of each other.
    (
        SELECT 0, place, count(*)::DOUBLE
        FROM places WHERE year = (SELECT max(year) FROM places) GROUP BY place
        UNION ALL
        SELECT unnest([1, 2, 3, 4, 5]), place, amount FROM intake
    )
    UNION ALL
    SELECT step + 1, next_place, sum(amount * rate)
    FROM waves JOIN rates USING (place)
    WHERE step < 5 AND next_place IS NOT NULL
    GROUP BY ALL
)
SELECT ((SELECT max(year) FROM places) + step)::INT AS school_year,
    place.school_id AS school_id, place.class_code AS class_code, sum(amount) AS n_expected
FROM waves
WHERE step > 0
GROUP BY step, place
