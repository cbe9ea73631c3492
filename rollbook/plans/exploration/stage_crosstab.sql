SELECT school_year, stage_level AS level,
    count(*) FILTER (gender = 'M') AS male, count(*) FILTER (gender = 'F') AS female
FROM ${described_students}
WHERE school_year = 2015
GROUP BY ALL
