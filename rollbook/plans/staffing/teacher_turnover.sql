WITH posts AS ${teaching_posts},
by_school AS (SELECT school_id, year, list(staff_id) AS ids FROM posts GROUP BY ALL),
by_year AS (SELECT year, list(DISTINCT staff_id) AS ids FROM posts GROUP BY ALL)
SELECT a.school_id, a.year::INT AS school_year, len(a.ids) AS n_teachers,
    len(list_intersect(a.ids, coalesce(b.ids, []))) AS n_stayed,
    len(list_intersect(a.ids, y.ids)) - n_stayed AS n_moved,
    n_teachers - n_stayed - n_moved AS n_left,
    coalesce(len(b.ids), 0) - n_stayed AS n_arriving,
    (n_moved + n_left) / n_teachers AS turnover
FROM by_school a
JOIN by_year y ON y.year = a.year + 1
LEFT JOIN by_school b ON b.school_id = a.school_id AND b.year = a.year + 1
