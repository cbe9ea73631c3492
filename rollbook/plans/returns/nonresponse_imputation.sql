WITH heads AS (
    SELECT school_id, school_year, class_code, sex, source, sum(n) AS n
    FROM (
        SELECT *, gender AS sex, 'register' AS source, 1::BIGINT AS n FROM enrolment
        UNION ALL BY NAME SELECT *, 'M' AS sex, 'return' AS source, male AS n FROM agewise_returns
        UNION ALL BY NAME SELECT *, 'F' AS sex, 'return' AS source, female AS n FROM agewise_returns
    )
    WHERE school_id IS NOT NULL AND class_code IS NOT NULL AND school_year BETWEEN 1 AND 9999
        AND sex IN ('M', 'F') AND n > 0
    GROUP BY ALL
), years AS (
    SELECT school_id, school_year,
        CASE WHEN 5 * coalesce(sum(n) FILTER (heads.source = 'register'), 0)
            < 3 * sum(n) FILTER (heads.source = 'return') THEN 'return' ELSE 'register' END AS source,
        lead(school_year) OVER (PARTITION BY school_id ORDER BY school_year) AS later
    FROM heads GROUP BY school_id, school_year
), reported AS (
    FROM heads SEMI JOIN years USING (school_id, school_year, source)
), gaps AS (
    SELECT school_id, school_year AS earlier, later, unnest(range(earlier + 1, later))::INT AS year
    FROM years
)
SELECT * REPLACE (n::DOUBLE AS n) FROM reported
UNION ALL
SELECT school_id, year, class_code, sex, 'interpolated',
    sum(n * CASE WHEN school_year = earlier THEN later - year ELSE year - earlier END)
        / (later - earlier)
FROM gaps JOIN reported USING (school_id)
WHERE school_year IN (earlier, later)
GROUP BY school_id, year, class_code, sex, earlier, later
