SELECT report, group_value, condition_desc, count(*) AS patient_count
FROM (
    SELECT unnest(['by_sex', 'by_city']) AS report, unnest([sex, city]) AS group_value,
        condition_desc
    FROM known_patients JOIN codings USING (patient_id)
)
GROUP BY ALL
