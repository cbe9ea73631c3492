WITH cells AS (
    SELECT 'enrolment' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM enrolment)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'assignments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM assignments)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staff', * FROM (SELECT COLUMNS(*)::VARCHAR FROM staff)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'schools', * FROM (SELECT COLUMNS(*)::VARCHAR FROM schools)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'class_levels', * FROM (SELECT COLUMNS(*)::VARCHAR FROM class_levels)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(content) AS n_null,
    count(DISTINCT content) AS n_distinct, max(copies) AS top_count
FROM (
    SELECT *, count(content) OVER (PARTITION BY table_name, column_name, content) AS copies
    FROM cells
)
GROUP BY ALL
