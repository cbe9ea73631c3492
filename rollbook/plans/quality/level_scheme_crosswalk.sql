SELECT *,
    (SELECT count(*) FROM enrolment WHERE class_code IS NOT DISTINCT FROM l.class_code)
        AS n_enrolment,
    (SELECT count(*) FROM assignments WHERE class_code IS NOT DISTINCT FROM l.class_code)
        AS n_assignments
FROM ${levels_of_class_codes} l
