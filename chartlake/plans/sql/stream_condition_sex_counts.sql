SELECT sex AS patient_sex, condition_desc, count(*) AS patient_count
FROM newest_records JOIN codings USING (patient_id)
GROUP BY ALL
