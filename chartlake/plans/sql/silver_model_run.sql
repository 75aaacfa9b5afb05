SELECT 'patients' AS model, 'view' AS materialized, 33 AS column_count, count(*) AS row_count,
    count(DISTINCT patient_id) AS patient_ids, count(*) - count(patient_id) AS null_id_rows
FROM first_records
UNION ALL
SELECT 'conditions', 'view', 11, count(*), count(DISTINCT patient_id), count(*) - count(patient_id)
FROM codings
