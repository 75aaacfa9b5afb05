WITH joined AS (
    SELECT patient_id, city, coding_pos,
        sex = 'FEMALE' AS chosen_patient,
        clinical_status = 'ACTIVE' AND condition_desc LIKE 'CHRONIC%' AS chosen_row
    FROM known_patients LEFT JOIN codings USING (patient_id)
)
SELECT city AS patient_city,
    count(DISTINCT patient_id) AS all_patients,
    count(DISTINCT patient_id) FILTER (chosen_row) AS patients_with_choice,
    count(coding_pos) FILTER (chosen_patient) AS rows_of_chosen_patients,
    count(DISTINCT patient_id) FILTER (chosen_patient AND chosen_row) AS both_patients,
    count(*) FILTER (chosen_patient AND chosen_row) AS both_rows
FROM joined
GROUP BY city
