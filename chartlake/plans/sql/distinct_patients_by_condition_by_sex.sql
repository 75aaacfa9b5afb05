SELECT sex AS patient_sex, condition_desc,
    count(DISTINCT patient_id) AS patients, count(*) AS condition_rows
FROM known_patients JOIN codings USING (patient_id)
GROUP BY ALL
