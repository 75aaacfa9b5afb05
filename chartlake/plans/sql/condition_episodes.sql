WITH ended AS (
    SELECT *, if(abatement >= onset, abatement, onset) AS last_day
    FROM condition_cases
    WHERE onset IS NOT NULL
),
marked AS (
    SELECT *,
        coalesce(onset - max(last_day) OVER (
            PARTITION BY patient_id, condition_cd ORDER BY onset, condition_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) > 30, true) AS opens
    FROM ended
),
numbered AS (
    SELECT *,
        sum(opens::INT) OVER (PARTITION BY patient_id, condition_cd ORDER BY onset) AS episode_no
    FROM marked
)
SELECT patient_id, condition_cd, episode_no::INT AS episode_no,
    min(onset) AS episode_start, max(last_day) AS episode_end, count(*) AS cases
FROM numbered
GROUP BY ALL
