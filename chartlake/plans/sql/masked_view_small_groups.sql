SELECT sex AS patient_sex, year(birth)::INT AS birth_year, left(postal_cd, 3) AS postal_area,
    count(*) AS patients, min(patient_id) AS first_patient_id
FROM known_patients
GROUP BY ALL
HAVING count(*) < 5
