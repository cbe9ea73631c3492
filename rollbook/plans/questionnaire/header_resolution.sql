WITH needed (sheet, label) AS (
    SELECT sheet, 'ISCED ' || unnest(['02', '1', '24', '25', '34', '35'])
    FROM (VALUES ('A2'), ('A3')) t (sheet)
    UNION
    SELECT sheet, 'ISCED ' || unnest(['02', '1', '2', '3', '24+34', '25+35'])
    FROM (VALUES ('A10'), ('A12')) t (sheet)
    UNION
    SELECT 'A5', replace(class_name, 'Class', 'Grade')
    FROM enrolment WHERE class_name LIKE '%Class %' AND class_code <= 6
    UNION
    SELECT 'A6', 'Grade ' || (trunc(class_code)::INT - 6)
    FROM enrolment WHERE class_name LIKE '%Class %' AND class_code >= 7
)
SELECT *,
    CASE WHEN n_cols = 0 THEN 'missing' WHEN n_cols > 1 THEN 'repeated'
         WHEN loose_col < cell_col THEN 'shadowed' ELSE 'ok' END AS verdict
FROM (
    SELECT sheet, label,
        count(DISTINCT h.cell_col) FILTER (header_text = label) AS n_cols,
        min(h.cell_col) FILTER (header_text = label) AS cell_col,
        min(h.cell_col) FILTER (contains(
            translate(header_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        )) AS loose_col
    FROM needed LEFT JOIN headers h USING (sheet)
    GROUP BY ALL
)
