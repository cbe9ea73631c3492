SELECT school_year, level_group, if(school_type = 1, 'PUBLIC', 'PRIVATE') AS sector, gender AS sex,
    count(*) AS n
FROM (SELECT *, unnest(level_groups) AS level_group FROM ${described_assignments})
JOIN staff USING (staff_id)
JOIN schools USING (school_id)
WHERE school_year IS NOT NULL AND gender IN ('M', 'F') AND school_type IN (1, 2)
GROUP BY ALL
