SELECT condition_id, condition_cd, condition_desc,
    upper(resource ->> '$.code.text') AS condition_txt,
    asserted_dttm, onset_dttm, abatement_dttm,
    upper(resource ->> '$.verificationStatus') AS verification_status,
    clinical_status, 1 AS condition_cnt, patient_id
FROM codings
