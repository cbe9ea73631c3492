SELECT *,
    (rank() OVER (PARTITION BY school_year, level ORDER BY repeater_share DESC))::INT
        AS repeater_rank
FROM (
    SELECT district, school_year, stage_level AS level, count(*) AS n,
        count(*) FILTER (gender = 'F') / nullif(count(*) FILTER (gender = 'M'), 0) AS girls_per_boy,
        count(*) FILTER (status = 'R') / count(*) AS repeater_share,
        count(*) FILTER (sector = 'Private') / count(*) AS private_share
    FROM ${described_students}
    LEFT JOIN (SELECT school_id, min(district) AS district FROM schools GROUP BY ALL)
        USING (school_id)
    WHERE school_year IS NOT NULL AND stage_level IS NOT NULL
    GROUP BY ALL
)
