-- Who teaches at which school in which year.
SELECT DISTINCT staff_id, school_id, school_year::BIGINT AS year
FROM assignments
WHERE staff_id IS NOT NULL AND school_id IS NOT NULL AND school_year IS NOT NULL
