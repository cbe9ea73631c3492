SELECT school_year, class_code, len(days) AS n,
    days[(n + 9) // 10] AS p10_days,
    days[(n + 1) // 2] AS p50_days,
    days[(9 * n + 9) // 10] AS p90_days
FROM (
    SELECT school_year, class_code, list(age_days::INT ORDER BY age_days) AS days
    FROM ${described_students}
    WHERE class_code IS NOT NULL AND age_days IS NOT NULL
    GROUP BY ALL
)
