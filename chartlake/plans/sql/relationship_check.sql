WITH counted AS (
    SELECT patient_id,
        count(*) FILTER (is_record) AS records,
        count(DISTINCT full_url) AS persons,
        count(*) FILTER (NOT is_record) AS condition_rows
    FROM (
        SELECT patient_id, is_record, full_url FROM records
        UNION ALL
        SELECT patient_id, false, NULL FROM codings
    )
    GROUP BY ALL
)
SELECT patient_id,
    CASE
        WHEN patient_id IS NULL THEN 'NULL_ID'
        WHEN records = 0 THEN 'ORPHAN_CONDITIONS'
        WHEN persons > 1 THEN 'SHARED_ID'
        WHEN condition_rows = 0 THEN 'NO_CONDITIONS'
    END AS problem,
    records, persons, condition_rows
FROM counted
WHERE problem IS NOT NULL
