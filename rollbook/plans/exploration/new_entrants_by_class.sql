SELECT school_year, class_code, count(dob) AS n
FROM enrolment
WHERE school_year = 2015 AND status = 'N'
GROUP BY ALL
ORDER BY class_code NULLS FIRST
