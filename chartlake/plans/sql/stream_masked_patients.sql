SELECT patient_id, patient_mrn, sex AS patient_sex, city AS patient_city, modified_at, records,
    '***PII MASKED***' AS patient_ssn,
    '***PII MASKED***' AS patient_birth_sex,
    '***PII MASKED***' AS patient_birth_city
FROM newest_records
JOIN patient_identifiers USING (patient_id)
JOIN (SELECT patient_id, count(*) AS records FROM records GROUP BY ALL) USING (patient_id)
