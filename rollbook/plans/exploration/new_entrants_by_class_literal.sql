SELECT school_year, class_code, count(age) AS n
FROM ${records_at_every_age}
WHERE school_year = 2015 AND status = 'N'
GROUP BY ALL
ORDER BY class_code NULLS FIRST
