FROM (
    SELECT class_code, class_name, count(*) OVER (PARTITION BY class_code) AS n_names,
        EXISTS (
            FROM class_levels c
            WHERE c.class_code = e.class_code AND c.class_name IS NOT DISTINCT FROM e.class_name
        ) AS is_official,
        n_rows, first_year, last_year
    FROM (
        SELECT class_code, class_name, count(*) AS n_rows,
            min(school_year) AS first_year, max(school_year) AS last_year
        FROM enrolment WHERE class_code IS NOT NULL GROUP BY ALL
    ) e
)
WHERE n_names > 1 OR NOT is_official
