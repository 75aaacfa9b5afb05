WITH sightings AS (
    SELECT DISTINCT ON (patient_id, condition_id, modified_at) *
    FROM condition_entries
    WHERE patient_id IS NOT NULL AND condition_id IS NOT NULL AND clinical_status IS NOT NULL
    ORDER BY bundle_id DESC, entry_pos DESC
)
SELECT patient_id, condition_id, modified_at AS changed_at,
    lag(clinical_status) OVER (PARTITION BY patient_id, condition_id ORDER BY modified_at)
        AS old_status,
    clinical_status AS new_status
FROM sightings
QUALIFY old_status <> new_status
