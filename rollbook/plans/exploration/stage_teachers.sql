SELECT school_year, stage_level AS level, gender, school_type, count(*) AS n
FROM ${described_assignments}
LEFT JOIN staff USING (staff_id)
LEFT JOIN schools USING (school_id)
WHERE school_year = 2015
GROUP BY ALL
