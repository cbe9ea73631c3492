WITH loaded AS (
    FROM enrolment
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id, verdict) FROM ${extract_load} WHERE verdict = 'ok'
), corrected AS (
    WITH enrolment AS (FROM loaded) FROM ${enrolment_upsert}
), reduced AS (
    WITH enrolment AS (FROM corrected) FROM ${enrolment_deduplicated}
)
FROM (WITH enrolment AS (FROM reduced) FROM ${questionnaire_export})
