SELECT city AS patient_city,
    row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, condition_desc)::INT AS city_rank,
    condition_desc,
    count(*) AS condition_count,
    sum(count(*)) OVER (PARTITION BY city)::BIGINT AS city_total
FROM known_patients JOIN codings USING (patient_id)
WHERE condition_desc IS NOT NULL
GROUP BY city, condition_desc
QUALIFY city_rank <= 5
