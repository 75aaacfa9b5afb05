WITH versions AS (
    SELECT *, coding_list[1] ->> '$.code' AS condition_cd,
        to_json([condition_cd, clinical_status, onset_dttm::TEXT, abatement_dttm::TEXT]) AS state
    FROM condition_entries
    WHERE patient_id IS NOT NULL AND condition_id IS NOT NULL
),
target AS (
    SELECT DISTINCT ON (patient_id, condition_id) patient_id, condition_id, state AS state_before
    FROM versions
    WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    ORDER BY modified_at DESC, bundle_id DESC, entry_pos DESC
)
SELECT DISTINCT ON (patient_id, condition_id) patient_id, condition_id,
    CASE
        WHEN state_before IS NULL THEN 'INSERTED'
        WHEN state_before <> state THEN 'UPDATED'
        ELSE 'UNCHANGED'
    END AS action,
    bundle_id, condition_cd, clinical_status, onset_dttm, abatement_dttm
FROM versions LEFT JOIN target USING (patient_id, condition_id)
ORDER BY modified_at DESC, bundle_id DESC, entry_pos DESC
