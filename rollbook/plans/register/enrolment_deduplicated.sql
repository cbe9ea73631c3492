SELECT student_id, school_year, class_code, class_name, gender, dob, school_type, status, school_id,
    count(*) OVER (PARTITION BY student_id, school_year) AS n_rows
FROM enrolment
WHERE student_id IS NOT NULL AND school_year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY student_id, school_year
    ORDER BY recorded_at DESC NULLS LAST, school_id DESC NULLS LAST, class_code DESC NULLS LAST,
        dob DESC NULLS LAST, school_type DESC NULLS LAST, gender DESC NULLS LAST,
        status DESC NULLS LAST, class_name DESC NULLS LAST
) = 1
