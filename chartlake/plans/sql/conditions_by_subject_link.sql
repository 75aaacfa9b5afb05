SELECT bundle_id, entry_pos, condition_id, subject_id, patient_id AS bundle_patient_id,
    CASE
        WHEN subject_id IS NULL THEN 'NO_SUBJECT'
        WHEN NOT EXISTS (FROM entries p WHERE p.is_patient AND p.full_url = subject_id)
            THEN 'UNRESOLVED'
        WHEN subject_id = patient_id THEN 'SAME'
        ELSE 'OTHER_PATIENT'
    END AS link_status
FROM (SELECT *, resource ->> '$.subject.reference' AS subject_id FROM condition_entries)
