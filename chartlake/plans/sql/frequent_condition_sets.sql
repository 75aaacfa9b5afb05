WITH RECURSIVE held(patient_id, codes, patients, population) AS (
    SELECT patient_id, []::VARCHAR[], 0::BIGINT, count(*) OVER ()
    FROM patient_codes
    GROUP BY patient_id
    UNION ALL
    SELECT patient_id, list_append(codes, condition_cd),
        count(*) OVER (PARTITION BY codes, condition_cd) AS holders, population
    FROM held JOIN patient_codes USING (patient_id)
    WHERE len(codes) = 0 OR condition_cd > codes[-1]
    QUALIFY holders >= 5 AND holders * 200 >= population
)
SELECT DISTINCT codes, len(codes)::INT AS set_size, patients, patients / population AS support
FROM held
WHERE len(codes) > 0
