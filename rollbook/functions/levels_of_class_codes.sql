-- Every class code in use, with its level under each scheme.
SELECT class_code,
    CASE WHEN class_code < 1 THEN 'ISCED 02'
         WHEN class_code BETWEEN 1 AND 6 THEN 'ISCED 1'
         WHEN class_code BETWEEN 7 AND 8 THEN 'ISCED 24'
         WHEN class_code IN (8.1, 8.2) THEN 'ISCED 25'
         WHEN class_code IN (10.1, 10.2) THEN 'ISCED 35'
         WHEN class_code BETWEEN 9 AND 13 THEN 'ISCED 34' END AS student_level,
    CASE WHEN class_code BETWEEN 8.1 AND 8.2 THEN 'ISCED 25'
         WHEN class_code BETWEEN 10.1 AND 10.2 THEN 'ISCED 35'
         ELSE student_level END AS teacher_level,
    CASE WHEN class_code BETWEEN 1 AND 6 THEN 'ISCED 1'
         WHEN class_code BETWEEN 7 AND 8 THEN 'ISCED 2'
         WHEN class_code BETWEEN 9 AND 13 THEN 'ISCED 3' END AS broad_level,
    CASE WHEN class_code BETWEEN 1 AND 6 THEN 'PRIMARY'
         WHEN class_code BETWEEN 7 AND 8 THEN 'LOWER SECONDARY' END AS entry_level,
    CASE WHEN class_code < 1 THEN 'PRESCHOOL'
         WHEN class_code BETWEEN 9 AND 13 THEN 'UPPER SECONDARY'
         ELSE entry_level END AS stage_level
FROM (SELECT class_code FROM enrolment UNION SELECT class_code FROM assignments)
