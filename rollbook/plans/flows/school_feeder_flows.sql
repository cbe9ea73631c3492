WITH places AS ${school_of_each_student},
moves AS (
    SELECT a.school_id AS from_school_id, b.school_id AS to_school_id, count(*) AS n_moves
    FROM places a
    JOIN places b ON b.student_id = a.student_id AND b.school_year = a.school_year::BIGINT + 1
    WHERE a.school_id <> b.school_id
    GROUP BY ALL
)
SELECT from_school_id,
    (row_number() OVER (origin ORDER BY n_moves DESC, to_school_id))::INT AS "position",
    to_school_id, n_moves, n_moves / sum(n_moves) OVER origin AS share
FROM moves
WINDOW origin AS (PARTITION BY from_school_id)
QUALIFY "position" <= 3
