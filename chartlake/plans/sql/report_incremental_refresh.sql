WITH early_records AS (
    SELECT DISTINCT ON (patient_id) patient_id, city
    FROM records
    WHERE loaded_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
    ORDER BY modified_at DESC, bundle_id DESC, entry_pos
)
SELECT city AS patient_city, condition_desc,
    count(*) FILTER (is_early) AS count_before, count(*) FILTER (NOT is_early) AS count_after
FROM (
    SELECT city, condition_desc, true AS is_early
    FROM early_records JOIN codings USING (patient_id)
    WHERE loaded_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
    UNION ALL
    SELECT city, condition_desc, false FROM newest_records JOIN codings USING (patient_id)
)
GROUP BY ALL
HAVING count_before <> count_after
