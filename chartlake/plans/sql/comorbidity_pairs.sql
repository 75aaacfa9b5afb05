WITH holders AS (SELECT *, count(*) OVER (PARTITION BY condition_cd) AS patients FROM patient_codes)
SELECT a.condition_cd AS code_a, b.condition_cd AS code_b, count(*) AS patients_both,
    a.patients AS patients_a, b.patients AS patients_b,
    count(*) * (SELECT count(DISTINCT patient_id) FROM patient_codes) / (a.patients * b.patients)
        AS lift
FROM holders a JOIN holders b ON a.patient_id = b.patient_id AND a.condition_cd < b.condition_cd
GROUP BY code_a, code_b, patients_a, patients_b
HAVING count(*) >= 3
