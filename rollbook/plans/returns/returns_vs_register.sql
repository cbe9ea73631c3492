SELECT school_id, school_year, class_code, n_returned, n_register,
    n_returned - n_register AS difference,
    CASE WHEN n_returned IS NULL THEN 'no_return' WHEN n_register IS NULL THEN 'no_register'
         WHEN difference > 0 THEN 'over' WHEN difference < 0 THEN 'under' ELSE 'equal' END
             AS verdict
FROM (
    SELECT school_id, school_year, class_code,
        sum(coalesce(male, 0) + coalesce(female, 0))::BIGINT AS n_returned
    FROM agewise_returns GROUP BY ALL
)
FULL JOIN (SELECT school_id, school_year, class_code, count(*) AS n_register
    FROM enrolment GROUP BY ALL)
    USING (school_id, school_year, class_code)
WHERE school_id IS NOT NULL AND school_year IS NOT NULL AND class_code IS NOT NULL
