SELECT school_id, school_year, class_code, age, sex, sum(heads)::BIGINT AS n
FROM ${returned_heads}
GROUP BY ALL
