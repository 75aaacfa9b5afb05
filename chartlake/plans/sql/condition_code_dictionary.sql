WITH coded AS (
    SELECT *, count(condition_desc) OVER (PARTITION BY condition_cd, condition_desc) AS frequency
    FROM codings
    WHERE condition_cd IS NOT NULL
)
SELECT condition_cd,
    first(condition_desc ORDER BY frequency DESC, condition_desc) AS condition_desc,
    count(DISTINCT condition_desc) AS desc_variants,
    count(*) AS condition_rows,
    count(*) - max(frequency) AS other_desc_rows,
    count(DISTINCT patient_id) AS patients
FROM coded
GROUP BY condition_cd
