SELECT role_name, patient_id, patient_mrn,
    if(role_name = 'SYSADMIN', patient_ssn, '***PII MASKED***') AS patient_ssn,
    patient_drivers_license_num,
    if(role_name = 'SYSADMIN', birth_sex, '***PII MASKED***') AS patient_birth_sex,
    if(role_name = 'SYSADMIN', birth_city, '***PII MASKED***') AS patient_birth_city
FROM (SELECT *, unnest(['SYSADMIN', 'PUBLIC', 'ACCOUNTADMIN']) AS role_name FROM smallest_values)
