SELECT school_year, class_code, count(*) AS n_students,
    count(*) FILTER (next_class > class_code) AS n_promoted,
    count(*) FILTER (next_class = class_code) AS n_repeated,
    count(*) FILTER (next_class < class_code) AS n_demoted,
    count(*) FILTER (next_class IS NULL) AS n_left,
    n_promoted / n_students AS promotion_rate,
    n_repeated / n_students AS repetition_rate,
    n_left / n_students AS leaving_rate
FROM ${next_class_of_each_student}
GROUP BY school_year, class_code
