SELECT school_year, class_code, class_name, coalesce(age::VARCHAR, 'N/A') AS age_text,
    count(*) FILTER (gender = 'M') AS male, count(*) FILTER (gender = 'F') AS female
FROM ${described_students}
WHERE school_year = 2014
GROUP BY ALL
