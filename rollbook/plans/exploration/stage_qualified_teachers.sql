SELECT school_year, stage_level AS level, gender, count(*) AS n
FROM ${described_assignments}
JOIN staff USING (staff_id)
WHERE school_year = 2015 AND teaching_qual = 'Y'
GROUP BY ALL
