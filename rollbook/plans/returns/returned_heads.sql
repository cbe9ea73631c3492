-- The non-zero counts of the lines with a readable age, one row per sex.
FROM (
    SELECT *,
        if(regexp_full_match(age_text, ' *[+-]?[0-9]+ *'), TRY_CAST(age_text
            AS SMALLINT), NULL)::INT
            AS age,
        unnest(['M', 'F']) AS sex,
        unnest([male, female]) AS heads
    FROM agewise_returns
)
WHERE heads <> 0 AND (age IS NOT NULL OR age_text IS NULL OR age_text = 'N/A')
