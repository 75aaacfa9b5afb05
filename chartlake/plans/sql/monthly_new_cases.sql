WITH monthly AS (
    SELECT condition_cd, date_trunc('month', first_onset)::DATE AS onset_month,
        count(*) AS new_patients
    FROM patient_codes
    WHERE first_onset IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    sum(new_patients) OVER so_far::BIGINT AS running_patients,
    sum(new_patients) OVER (so_far RANGE INTERVAL 11 MONTHS PRECEDING)::BIGINT AS trailing_12_months
FROM monthly
WINDOW so_far AS (PARTITION BY condition_cd ORDER BY onset_month)
