WITH official(level, youngest, oldest) AS (
    VALUES ('PRESCHOOL', 3, 5), ('PRIMARY', 6, 11), ('LOWER SECONDARY', 12, 13),
        ('UPPER SECONDARY', 14, 18)
), students AS (
    SELECT district, school_year, level, sex, count(DISTINCT student_id) AS enrolled,
        count(DISTINCT student_id) FILTER (age BETWEEN youngest AND oldest) AS official_age
    FROM ${described_students}
    JOIN official ON level = stage_level
    LEFT JOIN (SELECT school_id, min(district) AS district FROM schools GROUP BY ALL)
        USING (school_id)
    WHERE student_id IS NOT NULL
    GROUP BY ALL
), residents AS (
    SELECT *, CASE WHEN gender = 'M' THEN 'M' WHEN gender <> 'M' THEN 'F' END AS sex
    FROM population JOIN official ON age BETWEEN youngest AND oldest
)
SELECT district, school_year, level, sex, coalesce(max(enrolled), 0) AS n_enrolled,
    coalesce(max(official_age), 0) AS n_official_age,
    coalesce(sum(residents) FILTER (residents > 0), 0)::BIGINT AS n_population,
    n_official_age / nullif(n_population, 0) AS net_rate,
    n_enrolled / nullif(n_population, 0) AS gross_rate
FROM (FROM students UNION ALL BY NAME FROM residents)
WHERE sex IS NOT NULL AND school_year BETWEEN 1 AND 9999
GROUP BY district, school_year, level, sex
