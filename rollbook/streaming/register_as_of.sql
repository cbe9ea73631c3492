WITH changes AS (FROM enrolment_changes WHERE changed_at <= TIMESTAMP '2015-01-01')
SELECT student_id, school_year, class_code, class_name, gender, dob, school_type, status, school_id,
    recorded_at
FROM enrolment ANTI JOIN changes USING (student_id, school_year)
WHERE recorded_at IS NULL OR recorded_at <= TIMESTAMP '2015-01-01'
UNION ALL
SELECT student_id, school_year, class_code, class_name, gender, dob, school_type, status, school_id,
    changed_at
FROM changes
QUALIFY NOT is_delete AND row_number() OVER (
    PARTITION BY student_id, school_year ORDER BY changed_at DESC, change_id DESC
) = 1
