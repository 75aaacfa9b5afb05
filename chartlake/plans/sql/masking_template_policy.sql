SELECT 'SYSADMIN' AS role_name, * EXCLUDE (patient_ssn) FROM patient_identifiers
UNION ALL
SELECT 'PUBLIC', patient_id, patient_mrn, '***MASKED***', '***MASKED***' FROM patient_identifiers
