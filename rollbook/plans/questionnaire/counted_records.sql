-- One row for every time that a record of any year counts in a cell.
WITH students AS (
    SELECT *, (sex = 'F')::INT AS f, gender IN ('M', 'F') AND class_name LIKE '%Class %'
        AS is_graded
    FROM ${described_students}
    WHERE sex IS NOT NULL
), teachers AS (
    SELECT *, (gender <> 'M')::INT AS f
    FROM (SELECT *, unnest(level_groups) AS level_group FROM ${described_assignments})
    JOIN staff USING (staff_id)
    WHERE gender IS NOT NULL
), entries (school_id, school_year, sheet, cell_row, heading, fixed_col) AS (
    SELECT school_id, school_year, 'A2', if(sector = 'Public', 17, 18) + 4 * f, student_level, NULL
    FROM students
    UNION ALL
    SELECT school_id, school_year, 'A3',
        if(age > 29, 42, least(greatest(16 + age, 17), 41)) + 29 * f, student_level, NULL
    FROM students WHERE age IS NOT NULL
    UNION ALL
    SELECT school_id, school_year, 'A5',
        if(age IS NULL, 40, least(greatest(14 + age, 17), 39)) + 26 * f,
        replace(class_name, 'Class', 'Grade'), NULL
    FROM students WHERE is_graded AND class_code <= 6
    UNION ALL
    SELECT school_id, school_year, 'A6',
        if(age IS NULL, 34, least(greatest(8 + age, 17), 33)) + 20 * f,
        'Grade ' || (trunc(class_code)::INT - 6), NULL
    FROM students WHERE is_graded AND class_code >= 7
    UNION ALL
    SELECT school_id, school_year, 'A7', 17 + f, NULL,
        if(class_code >= 9, 68, if(class_code >= 7, 23, 14) + trunc(3 * class_code)::INT)
    FROM students WHERE status = 'R' AND broad_level IS NOT NULL
    UNION ALL
    SELECT school_id, school_year, 'A8',
        if(age IS NULL, 34, least(greatest(14 + age, 17), 33)) + 20 * f, NULL,
        if(class_code >= 7, 23, 17)
    FROM students WHERE status = 'N' AND entry_level IS NOT NULL
    UNION ALL
    SELECT school_id, school_year, 'A10', 16 + school_type + 4 * f, level_group, NULL
    FROM teachers JOIN schools USING (school_id)
    WHERE gender IN ('M', 'F') AND school_type IN (1, 2)
    UNION ALL
    SELECT school_id, school_year, 'A12', 17 + f, level_group, NULL
    FROM teachers WHERE teaching_qual = 'Y'
)
SELECT school_id, school_year, e.sheet, cell_row, coalesce(fixed_col, header_col) AS cell_col
FROM entries e
LEFT JOIN (SELECT sheet, header_text, min(cell_col) AS header_col FROM headers GROUP BY ALL) h
    ON h.sheet = e.sheet AND h.header_text = e.heading
WHERE school_year BETWEEN 1 AND 9999 AND coalesce(fixed_col, header_col) IS NOT NULL
