SELECT school_year, stage_level AS level, class_code, c.class_name, age,
    count(*) FILTER (gender = 'M') AS male, count(*) FILTER (gender = 'F') AS female
FROM ${described_students}
JOIN class_levels c USING (class_code)
WHERE school_year = 2015
GROUP BY ALL
ORDER BY class_code, c.class_name NULLS FIRST, age NULLS FIRST
