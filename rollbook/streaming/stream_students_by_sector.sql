SELECT school_year, student_level AS level, sector, sex, count(*) AS n
FROM ${described_students}
WHERE school_year IS NOT NULL AND student_level IS NOT NULL AND sex IS NOT NULL
GROUP BY ALL
