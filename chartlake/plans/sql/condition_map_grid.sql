WITH placed AS (
    SELECT patient_id, coding_pos, condition_desc,
        floor(latitude * 4)::INT AS lat_cell, floor(longitude * 4)::INT AS lon_cell,
        count(condition_desc) OVER (PARTITION BY lat_cell, lon_cell, condition_desc) AS frequency
    FROM known_patients LEFT JOIN codings USING (patient_id)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT lat_cell, lon_cell,
    count(DISTINCT patient_id) AS patients,
    count(coding_pos) AS condition_rows,
    first(condition_desc ORDER BY frequency DESC, condition_desc) AS top_condition
FROM placed
GROUP BY ALL
