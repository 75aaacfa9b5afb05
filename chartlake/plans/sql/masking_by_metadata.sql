WITH denied AS (
    SELECT column_name, replacement
    FROM bindings LEFT JOIN policies USING (policy_name)
    WHERE view_name = 'patients' AND policy_name IS NOT NULL
        AND NOT coalesce(list_contains(allowed_roles, 'ANALYST'), false)
),
shown AS (
    SELECT patient_id, column_name, if(denied.column_name IS NULL, clear, replacement) AS value
    FROM (
        FROM patient_identifiers
        UNPIVOT INCLUDE NULLS (clear FOR column_name IN (COLUMNS(* EXCLUDE (patient_id))))
    )
    LEFT JOIN denied USING (column_name)
)
SELECT patient_id,
    min(value) FILTER (column_name = 'patient_mrn') AS patient_mrn,
    min(value) FILTER (column_name = 'patient_ssn') AS patient_ssn,
    min(value) FILTER (column_name = 'patient_drivers_license_num') AS patient_drivers_license_num,
    min(value) FILTER (column_name = 'patient_passport_num') AS patient_passport_num
FROM shown
GROUP BY ALL
