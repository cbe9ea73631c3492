-- Every assignment with its levels, its level groups and whether the teacher is qualified.
SELECT a.*, teacher_level, stage_level,
    CASE WHEN teacher_level IN ('ISCED 02', 'ISCED 1') THEN [teacher_level]
         WHEN teacher_level LIKE '%4' THEN [left(teacher_level, 7), 'ISCED 24+34']
         WHEN teacher_level LIKE '%5' THEN [left(teacher_level, 7), 'ISCED 25+35']
    END AS level_groups,
    EXISTS (FROM staff s WHERE s.staff_id = a.staff_id AND teaching_qual = 'Y') AS is_qualified
FROM assignments a
LEFT JOIN ${levels_of_class_codes} l ON l.class_code = a.class_code
