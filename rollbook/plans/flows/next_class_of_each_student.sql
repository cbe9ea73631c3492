-- Every student's class beside their class a year later, for years whose next year is on record.
WITH classes AS ${class_of_each_student}
SELECT a.*, b.class_code AS next_class
FROM classes a
LEFT JOIN classes b ON b.student_id = a.student_id AND b.school_year = a.school_year::BIGINT + 1
WHERE a.school_year::BIGINT + 1 IN (SELECT school_year FROM classes)
