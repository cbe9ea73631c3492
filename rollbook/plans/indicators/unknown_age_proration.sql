WITH counts AS (
    SELECT school_year, class_code, sex, age, count(age) AS n_known,
        sum(count(age)) OVER same_group AS k, sum(count(*) - count(age)) OVER same_group AS u
    FROM ${described_students}
    WHERE school_year BETWEEN 1 AND 9999 AND class_code IS NOT NULL AND sex IS NOT NULL
    GROUP BY school_year, class_code, sex, age
    WINDOW same_group AS (PARTITION BY school_year, class_code, sex)
), spread AS (
    SELECT *, u * n_known // k + (
        row_number() OVER (same_group ORDER BY u * n_known % k DESC, age)
            <= u - sum(u * n_known // k) OVER same_group
    )::INT AS added
    FROM counts
    WHERE age IS NOT NULL
    WINDOW same_group AS (PARTITION BY school_year, class_code, sex)
    UNION ALL
    SELECT *, u FROM counts WHERE k = 0
)
SELECT school_year, class_code, sex, age, n_known, added::BIGINT AS n_added, n_known + n_added AS n
FROM spread
