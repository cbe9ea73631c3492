WITH graded AS (FROM ${returned_heads} WHERE school_year = 2014 AND class_name LIKE '%Class %'),
sheets (school_year, sheet, grade, cell_row, cell_value) AS (
    SELECT school_year, 'A5', replace(class_name, 'Class', 'Grade'),
        if(age IS NULL, 40, least(greatest(14 + age, 17), 39)) + if(sex = 'F', 26, 0), sum(heads)
    FROM graded WHERE class_code <= 6 GROUP BY ALL
    UNION ALL
    SELECT school_year, 'A6', 'Grade ' || (trunc(class_code)::INT - 6),
        if(age IS NULL, 34, least(greatest(8 + age, 17), 33)) + if(sex = 'F', 20, 0), sum(heads)
    FROM graded WHERE class_code >= 7 GROUP BY ALL
)
SELECT school_year, sheet, grade, cell_row,
    (SELECT min(cell_col) FROM headers h WHERE h.sheet = s.sheet AND header_text = grade)
        AS cell_col,
    cell_value::BIGINT AS cell_value
FROM sheets s
