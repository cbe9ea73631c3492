SELECT *,
    if(sector = 'Public', 17, 18) + if(sex = 'F', 4, 0) AS cell_row,
    (SELECT min(cell_col) FROM headers WHERE sheet = 'A2' AND header_text = level) AS cell_col
FROM (
    SELECT school_year, student_level AS level, sector, sex, count(*) AS n
    FROM ${described_students}
    WHERE school_year = 2014 AND student_level IS NOT NULL AND sex IS NOT NULL
    GROUP BY ALL
)
