-- Every student record with its levels, sector, sex and age on census day.
SELECT e.*, l.* EXCLUDE (class_code),
    CASE WHEN school_type = 1 THEN 'Public' ELSE 'Private' END AS sector,
    CASE WHEN gender = 'M' THEN 'M' WHEN gender <> 'M' THEN 'F' END AS sex,
    CASE WHEN school_year BETWEEN 1 AND 9999 THEN make_date(school_year, 1, 1) - dob END
        AS age_days,
    trunc(age_days / 365.25)::INT AS age
FROM enrolment e
LEFT JOIN ${levels_of_class_codes} l ON l.class_code = e.class_code
