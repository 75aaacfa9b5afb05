SELECT statement_id, session_id, role_name, replayed.patient_id,
    known.patient_id IS NOT NULL AS found,
    CASE WHEN found THEN if(role_name = 'SYSADMIN', patient_ssn, '***PII MASKED***') END
        AS patient_ssn
FROM replayed LEFT JOIN patient_identifiers known USING (patient_id)
WHERE kind = 'read'
