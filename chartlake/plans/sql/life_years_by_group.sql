SELECT race AS patient_core_race, ethnicity AS patient_core_ethnicity,
    count(*) AS patients,
    count(*) FILTER (patient_id IN (SELECT patient_id FROM records WHERE death IS NOT NULL))
        AS deceased,
    count(try_cast(qaly AS DOUBLE)) AS with_qaly,
    avg(try_cast(qaly AS DOUBLE)) AS mean_qaly,
    avg(try_cast(daly AS DOUBLE)) AS mean_daly
FROM smallest_values
WHERE patient_id IS NOT NULL
GROUP BY race, ethnicity
