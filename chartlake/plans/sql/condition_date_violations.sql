WITH spans AS (
    SELECT patient_id, condition_id, min(onset_dttm) AS onset, max(abatement_dttm) AS abatement
    FROM condition_entries
    WHERE patient_id IS NOT NULL AND condition_id IS NOT NULL
    GROUP BY ALL
),
lives AS (SELECT patient_id, min(birth) AS birth, max(death) AS death FROM records GROUP BY ALL)
FROM (
    SELECT patient_id, condition_id,
        unnest(['ABATED_BEFORE_ONSET', 'ONSET_BEFORE_BIRTH', 'ONSET_AFTER_DEATH']) AS rule,
        unnest([onset - abatement, birth - onset, onset - death])::INT AS days_off
    FROM spans LEFT JOIN lives USING (patient_id)
)
WHERE days_off > 0
