WITH changes AS (
    SELECT *, row_number() OVER turns AS turn,
        lead(change_id) OVER turns AS ended_by, lead(changed_at) OVER turns AS valid_to
    FROM (SELECT DISTINCT * FROM enrolment_changes)
    WINDOW turns AS (PARTITION BY student_id, school_year ORDER BY changed_at, change_id)
)
SELECT student_id, school_year, class_code, class_name, gender, dob, school_type, status, school_id,
    NULL::BIGINT AS change_id, recorded_at AS valid_from, ended_by, valid_to
FROM enrolment
LEFT JOIN (
    SELECT student_id, school_year, change_id AS ended_by, changed_at AS valid_to
    FROM changes WHERE turn = 1
) USING (student_id, school_year)
UNION ALL
SELECT student_id, school_year, class_code, class_name, gender, dob, school_type, status, school_id,
    change_id, changed_at, ended_by, valid_to
FROM changes
WHERE NOT is_delete
