SELECT DISTINCT patient_id, condition_id, condition_cd, condition_desc, clinical_status,
    onset_dttm, abatement_dttm
FROM codings
