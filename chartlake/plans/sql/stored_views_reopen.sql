SELECT role_name, patient_id,
    if(role_name = 'SYSADMIN', patient_ssn, '***PII MASKED***') AS patient_ssn,
    coalesce(coded, 0) AS condition_rows
FROM (SELECT *, unnest(['SYSADMIN', 'PUBLIC']) AS role_name FROM patient_identifiers)
LEFT JOIN (SELECT patient_id, count(*) AS coded FROM codings GROUP BY ALL) USING (patient_id)
WHERE patient_id IS NOT NULL
