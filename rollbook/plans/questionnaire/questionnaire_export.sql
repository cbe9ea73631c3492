SELECT school_year, sheet, cell_row, cell_col, sum(n)::BIGINT AS cell_value
FROM (
    SELECT 'A2' AS sheet, * FROM ${students_by_sector}
    UNION ALL BY NAME SELECT 'A3' AS sheet, * FROM ${students_by_age}
    UNION ALL BY NAME SELECT 'A5' AS sheet, * FROM ${primary_by_grade_age}
    UNION ALL BY NAME SELECT 'A6' AS sheet, * FROM ${lower_secondary_by_grade_age}
    UNION ALL BY NAME SELECT 'A7' AS sheet, * FROM ${repeaters_by_grade}
    UNION ALL BY NAME SELECT 'A8' AS sheet, * FROM ${new_entrants_by_age}
    UNION ALL BY NAME SELECT 'A10' AS sheet, * FROM ${teachers_by_sector}
    UNION ALL BY NAME SELECT 'A12' AS sheet, * FROM ${qualified_teachers}
)
WHERE cell_col IS NOT NULL
GROUP BY ALL
