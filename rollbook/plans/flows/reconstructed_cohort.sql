WITH RECURSIVE rates AS MATERIALIZED (
    SELECT school_year, class_code, next_class,
        count(*) / sum(count(*)) OVER (PARTITION BY school_year, class_code) AS rate
    FROM ${next_class_of_each_student}
    GROUP BY school_year, class_code, next_class
), steps (school_year, step, class_code, amount, arrived) AS (
    SELECT DISTINCT school_year, 0, 1::DECIMAL(5, 2), 1000::DOUBLE, 1000::DOUBLE FROM rates
    UNION ALL
    SELECT school_year, step + 1, next_class, sum(amount * rate),
        sum(if(next_class = class_code, 0, amount * rate))
    FROM steps JOIN rates USING (school_year, class_code)
    WHERE step < 24 AND next_class IS NOT NULL
    GROUP BY ALL
)
SELECT school_year, class_code, sum(amount) AS student_years, sum(arrived) AS arrivals
FROM steps
GROUP BY ALL
