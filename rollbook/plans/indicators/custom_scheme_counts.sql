SELECT scheme, school_year, level, count(*) AS n,
    count(*) FILTER (gender = 'M') AS male, count(*) FILTER (gender = 'F') AS female
FROM (
    SELECT *, (
        SELECT arg_min(level_name, rule_id)
        FROM level_rules r
        WHERE r.scheme = e.scheme AND class_code IS NOT NULL
            AND (class_from IS NULL OR class_from <= class_code)
            AND (class_to IS NULL OR class_code <= class_to)
    ) AS level
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT scheme) FROM level_rules)) AS scheme FROM enrolment
    ) e
)
GROUP BY ALL
