WITH typed AS (
    SELECT line_id, raw_line, f,
        if(regexp_full_match(f[1], '-?[0-9]+'), TRY_CAST(f[1] AS BIGINT), NULL) AS student_id,
        if(regexp_full_match(f[2], '-?[0-9]+'), TRY_CAST(f[2] AS INT), NULL) AS school_year,
        if(regexp_full_match(f[3], '-?[0-9]{1,3}(\.[0-9]{1,2})?'), TRY_CAST(f[3]
            AS DECIMAL(5, 2)), NULL)
            AS class_code,
        nullif(f[4], '') AS class_name,
        nullif(f[5], '') AS gender,
        if(regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[6] >= '0001',
           TRY_CAST(f[6] AS DATE), NULL) AS dob,
        if(regexp_full_match(f[7], '-?[0-9]+'), TRY_CAST(f[7] AS INT), NULL) AS school_type,
        nullif(f[8], '') AS status
    FROM (SELECT *, string_split(raw_line, '|') AS f FROM enrolment_extract)
), verdicts AS (
    SELECT line_id,
        CASE WHEN raw_line IS NULL OR raw_line = '' THEN 'blank'
             WHEN starts_with(raw_line, 'student_id|') THEN 'header'
             WHEN len(f) <> 8 THEN 'field_count'
             WHEN f[1] <> '' AND student_id IS NULL THEN 'bad_student_id'
             WHEN f[2] <> '' AND school_year IS NULL THEN 'bad_school_year'
             WHEN f[3] <> '' AND class_code IS NULL THEN 'bad_class_code'
             WHEN f[6] <> '' AND dob IS NULL THEN 'bad_dob'
             WHEN f[7] <> '' AND school_type IS NULL THEN 'bad_school_type'
             ELSE 'ok' END AS verdict
    FROM typed
)
SELECT v.*, t.* EXCLUDE (line_id, raw_line, f)
FROM verdicts v
LEFT JOIN typed t ON t.line_id = if(v.verdict = 'ok', v.line_id, NULL)
