SELECT sex AS patient_sex, condition_desc, count(*) AS patient_count
FROM known_patients JOIN codings USING (patient_id)
GROUP BY ALL
ORDER BY patient_count DESC
