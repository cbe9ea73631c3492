SELECT school_year,
    CASE WHEN class_code < 1 THEN 'ISCED 02'
         WHEN class_code BETWEEN 1 AND 6 THEN 'ISCED 1'
         WHEN class_code BETWEEN 7 AND 8 THEN 'ISCED 24'
         WHEN class_code IN (8.1, 8.2) THEN 'ISCED 25'
         WHEN class_code IN (10.1, 10.2) THEN 'ISCED 35'
         WHEN class_code BETWEEN 9 AND 13 THEN 'ISCED 34' END AS level,
    if(school_type = 1, 'Public', 'Private') AS sector,
    if(gender = 'M', 'M', 'F') AS sex,
    count(*) FILTER (sign = -1) AS n_before,
    count(*) FILTER (sign = 1) AS n_after,
    sum(sign)::BIGINT AS n_change
FROM (
    SELECT *, -1 AS sign FROM enrolment
    UNION ALL BY NAME SELECT *, 1 AS sign FROM ${enrolment_upsert}
)
WHERE school_year IS NOT NULL AND gender IS NOT NULL AND level IS NOT NULL
GROUP BY ALL
