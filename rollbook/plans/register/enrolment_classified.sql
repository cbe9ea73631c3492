SELECT student_id, school_year, class_code, student_level AS level, sector, sex, age,
    CASE WHEN age < 2 THEN '<2' WHEN age > 29 THEN '>29' WHEN age > 24 THEN '25-29'
         ELSE age::VARCHAR END AS band_a3,
    CASE WHEN age < 4 THEN '<4' WHEN age > 24 THEN '>24' ELSE age_text END AS band_a5,
    CASE WHEN age < 10 THEN '<10' WHEN age > 24 THEN '>24' ELSE age_text END AS band_a6,
    CASE WHEN age < 4 THEN '<4' WHEN age > 18 THEN '>18' ELSE age_text END AS band_a8
FROM (SELECT *, coalesce(age::VARCHAR, 'unknown') AS age_text FROM ${described_students})
