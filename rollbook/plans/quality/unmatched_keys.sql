WITH uses (source_table, target_table, school_year, is_null, matches) AS (
    SELECT 'assignments', 'staff', school_year, staff_id IS NULL,
        (SELECT count(*) FROM staff t WHERE t.staff_id = s.staff_id) FROM assignments s
    UNION ALL
    SELECT 'assignments', 'schools', school_year, school_id IS NULL,
        (SELECT count(*) FROM schools t WHERE t.school_id = s.school_id) FROM assignments s
    UNION ALL
    SELECT 'assignments', 'class_levels', school_year, class_code IS NULL,
        (SELECT count(*) FROM class_levels t WHERE t.class_code = s.class_code) FROM assignments s
    UNION ALL
    SELECT 'enrolment', 'schools', school_year, school_id IS NULL,
        (SELECT count(*) FROM schools t WHERE t.school_id = s.school_id) FROM enrolment s
    UNION ALL
    SELECT 'enrolment', 'class_levels', school_year, class_code IS NULL,
        (SELECT count(*) FROM class_levels t WHERE t.class_code = s.class_code) FROM enrolment s
)
SELECT source_table, target_table, school_year, count(*) AS n_rows,
    count(*) FILTER (is_null) AS n_null,
    count(*) FILTER (NOT is_null AND matches = 0) AS n_unmatched,
    count(*) FILTER (matches > 1) AS n_multiplied
FROM uses
GROUP BY ALL
