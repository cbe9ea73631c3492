SELECT school_year, sheet, cell_row, cell_col,
    coalesce(c.cell_value, 0) AS corrected_value,
    coalesce(l.cell_value, 0) AS literal_value,
    literal_value - corrected_value AS difference
FROM ${questionnaire_export} c
FULL JOIN ${questionnaire_export_literal} l USING (school_year, sheet, cell_row, cell_col)
