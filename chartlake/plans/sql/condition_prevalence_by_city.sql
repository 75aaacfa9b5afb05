WITH affected AS (
    SELECT city AS patient_city, condition_cd, count(*) AS patients, city_patients
    FROM (SELECT *, count(*) OVER (PARTITION BY city) AS city_patients FROM known_patients)
    JOIN patient_codes USING (patient_id)
    GROUP BY ALL
)
SELECT *,
    patients / city_patients AS prevalence,
    prevalence / (
        sum(patients) OVER (PARTITION BY condition_cd) / (SELECT count(*) FROM known_patients)
    ) AS relative_prevalence
FROM affected
