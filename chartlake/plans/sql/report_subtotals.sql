SELECT (3 - bit_count(grouping(state, city, condition_desc)))::INT AS level,
    state AS patient_state, city AS patient_city, condition_desc,
    count(*) AS condition_rows, count(DISTINCT patient_id) AS patients
FROM known_patients JOIN codings USING (patient_id)
GROUP BY ROLLUP (state, city, condition_desc)
