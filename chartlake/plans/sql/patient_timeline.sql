SELECT patient_id, count(*)::INT AS code_count,
    list(
        {condition_cd: condition_cd, first_onset: first_onset, last_onset: last_onset, cases: cases}
        ORDER BY first_onset NULLS LAST, condition_cd
    ) AS timeline
FROM (
    SELECT patient_id, condition_cd, min(onset) AS first_onset, max(onset) AS last_onset,
        count(*) AS cases
    FROM condition_cases
    GROUP BY ALL
)
GROUP BY patient_id
