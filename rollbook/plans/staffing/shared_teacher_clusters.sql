WITH RECURSIVE posts AS MATERIALIZED ${teaching_posts},
links AS MATERIALIZED (
    SELECT DISTINCT year, a.school_id, b.school_id AS partner
    FROM posts a JOIN posts b USING (year, staff_id)
), reached (year, school_id, origin) AS (
    SELECT year, school_id, school_id FROM posts
    UNION
    SELECT year, partner, origin FROM reached JOIN links USING (year, school_id)
        WHERE origin < partner
), clusters AS (
    SELECT year, school_id, min(origin) AS cluster_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT year, cluster_id, count(DISTINCT school_id) AS n_schools,
        count(DISTINCT staff_id) AS n_teachers
    FROM posts JOIN clusters USING (year, school_id)
    GROUP BY ALL
)
SELECT year::INT AS school_year, school_id, cluster_id, n_schools, n_teachers
FROM clusters JOIN sizes USING (year, cluster_id)
