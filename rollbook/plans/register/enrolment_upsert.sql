SELECT student_id, school_year, class_code, class_name, gender, dob, school_type, status, school_id,
    recorded_at
FROM enrolment ANTI JOIN enrolment_changes USING (student_id, school_year)
UNION ALL
SELECT student_id, school_year, class_code, class_name, gender, dob, school_type, status, school_id,
    changed_at
FROM enrolment_changes
QUALIFY NOT is_delete AND row_number() OVER (
    PARTITION BY student_id, school_year ORDER BY changed_at DESC, change_id DESC
) = 1
