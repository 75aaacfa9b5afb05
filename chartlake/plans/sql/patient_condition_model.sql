SELECT patient_id, sex AS patient_sex, city AS patient_city, state AS patient_state,
    birth AS patient_birth_dt, condition_id, condition_cd, condition_desc, clinical_status,
    onset_dttm
FROM known_patients JOIN codings USING (patient_id)
