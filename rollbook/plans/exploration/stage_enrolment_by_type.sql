SELECT school_year, stage_level AS level, school_type, gender, count(*) AS n
FROM ${described_students}
WHERE school_year = 2015 AND class_code IS NOT NULL
GROUP BY ALL
ORDER BY level NULLS FIRST
