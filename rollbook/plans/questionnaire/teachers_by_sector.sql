SELECT *,
    if(sector = 'PUBLIC', 17, 18) + if(sex = 'F', 4, 0) AS cell_row,
    (SELECT min(cell_col) FROM headers WHERE sheet = 'A10' AND header_text = level_group)
        AS cell_col
FROM ${stream_teachers_by_sector}
WHERE school_year = 2014
