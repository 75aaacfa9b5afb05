WITH checked AS (
    SELECT *, unnest(['birthDate', 'deceasedDateTime']) AS field FROM entries WHERE is_patient
    UNION ALL
    SELECT *, unnest(['assertedDate', 'onsetDateTime', 'abatementDateTime'])
    FROM entries
    WHERE is_condition
)
SELECT bundle_id, entry_pos, field, resource ->> ('$.' || field) AS raw_value,
    CASE
        WHEN regexp_full_match(raw_value, '\d{4}(-\d{2})?') THEN 'PARTIAL'
        WHEN regexp_matches(raw_value, '^\d{4}-\d{2}-\d{2}') THEN 'IMPOSSIBLE'
        ELSE 'NOT_A_DATE'
    END AS problem
FROM checked
WHERE raw_value IS NOT NULL
    AND try_cast(regexp_extract(raw_value, '^\d{4}-\d{2}-\d{2}') AS DATE) IS NULL
