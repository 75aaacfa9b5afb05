WITH aged AS (
    SELECT *, strftime(first_onset, '%Y%m%d')::INT - strftime(birth, '%Y%m%d')::INT AS elapsed
    FROM known_patients JOIN patient_codes USING (patient_id)
)
SELECT condition_cd, sex AS patient_sex,
    CASE WHEN elapsed >= 0 THEN least(elapsed // 100000 * 10, 90) END AS age_band,
    count(*) AS patients
FROM aged
GROUP BY ALL
