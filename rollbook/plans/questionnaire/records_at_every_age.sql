-- Each student record once for every record of the same student, at the age that the other gives.
SELECT a.* EXCLUDE (age), b.school_year AS other_year,
    CASE WHEN a.school_year BETWEEN 1 AND 9999
         THEN trunc((make_date(a.school_year, 1, 1) - b.dob) / 365.25)::INT END AS age
FROM ${described_students} a
JOIN enrolment b ON b.student_id = a.student_id
