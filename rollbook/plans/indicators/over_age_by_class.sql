WITH students AS (
    FROM ${described_students} WHERE class_code IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
), usual AS (
    SELECT school_year, class_code, first(age ORDER BY votes DESC, age) AS usual_age
    FROM (SELECT school_year, class_code, age, count(*) AS votes FROM students GROUP BY ALL)
    GROUP BY ALL
)
SELECT school_year, class_code, sector, sex, usual_age, count(*) AS n,
    count(*) FILTER (age < usual_age) AS n_under,
    count(*) FILTER (age >= usual_age + 2) AS n_over,
    n_over / n AS over_share
FROM students JOIN usual USING (school_year, class_code)
GROUP BY school_year, class_code, sector, sex, usual_age
