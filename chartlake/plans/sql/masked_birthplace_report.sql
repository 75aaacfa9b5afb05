SELECT role_name,
    if(role_name = 'SYSADMIN', birth_sex, '***PII MASKED***') AS patient_birth_sex,
    if(role_name = 'SYSADMIN', birth_city, '***PII MASKED***') AS patient_birth_city,
    count(DISTINCT patient_id) AS patients,
    count(coding_pos) AS condition_rows
FROM (SELECT *, unnest(['SYSADMIN', 'PUBLIC']) AS role_name FROM smallest_values)
LEFT JOIN codings USING (patient_id)
WHERE patient_id IS NOT NULL
GROUP BY ALL
