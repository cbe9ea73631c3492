SELECT *,
    if(sex = 'M', 17, 18) AS cell_row,
    (SELECT min(cell_col) FROM headers WHERE sheet = 'A12' AND header_text = level_group)
        AS cell_col
FROM (
    SELECT school_year, level_group, if(gender = 'M', 'M', 'F') AS sex, count(*) AS n
    FROM (SELECT *, unnest(level_groups) AS level_group FROM ${described_assignments})
    JOIN staff USING (staff_id)
    WHERE school_year = 2014 AND teaching_qual = 'Y' AND gender IS NOT NULL
    GROUP BY ALL
)
