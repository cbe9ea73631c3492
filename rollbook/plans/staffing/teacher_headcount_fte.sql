SELECT school_year, teacher_level AS level, count(*) AS n_assignments,
    count(DISTINCT staff_id) AS n_teachers, sum(share) AS fte,
    sum(if(is_qualified, share, 0)) AS qualified_fte
FROM (
    SELECT *, 1 / count(*) OVER (PARTITION BY staff_id, school_year) AS share
    FROM ${described_assignments}
    WHERE staff_id IS NOT NULL AND school_year IS NOT NULL
)
GROUP BY ALL
