SELECT * REPLACE (
    '***PII MASKED***' AS patient_ssn,
    '***PII MASKED***' AS patient_birth_sex,
    '***PII MASKED***' AS patient_birth_city
)
FROM patient_model
WHERE patient_id IS NOT NULL
ORDER BY patient_id
LIMIT 5
