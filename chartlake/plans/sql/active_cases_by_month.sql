SELECT day::DATE AS report_day, condition_cd,
    count(*) AS active_cases, count(DISTINCT patient_id) AS active_patients
FROM generate_series(DATE '2020-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) report_days(day)
JOIN condition_cases ON onset <= day AND (abatement IS NULL OR abatement > day)
GROUP BY ALL
