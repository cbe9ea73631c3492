SELECT student_id, first_year, last_year,
    TRY_CAST(
        first_year::BIGINT - 1 - lag(last_year) OVER (PARTITION BY student_id ORDER BY first_year)
        AS INT
    ) AS years_away,
    n_schools, top_class
FROM (
    SELECT student_id, spell, min(school_year) AS first_year, max(school_year) AS last_year,
        count(DISTINCT school_id) AS n_schools, max(class_code) AS top_class
    FROM (
        SELECT *, school_year - dense_rank() OVER (PARTITION BY student_id ORDER BY school_year)
            AS spell
        FROM enrolment
        WHERE student_id IS NOT NULL AND school_year IS NOT NULL
    )
    GROUP BY ALL
)
