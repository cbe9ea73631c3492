SELECT school_year, class_code,
    count(*) FILTER (gender = 'M') AS male, count(*) FILTER (gender = 'F') AS female
FROM enrolment
WHERE school_year = 2015 AND status = 'R'
GROUP BY ALL
