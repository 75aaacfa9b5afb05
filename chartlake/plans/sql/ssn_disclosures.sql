SELECT patient_id, count(*) AS clear_reads, count(DISTINCT session_id) AS sessions,
    min(issued_at) AS first_read_at, max(issued_at) AS last_read_at
FROM replayed JOIN patient_identifiers USING (patient_id)
WHERE kind = 'read' AND role_name = 'SYSADMIN' AND patient_ssn IS NOT NULL
GROUP BY patient_id
