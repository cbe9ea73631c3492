SELECT school_id, school_year, count(*) AS roll
FROM ${school_of_each_student}
GROUP BY ALL
