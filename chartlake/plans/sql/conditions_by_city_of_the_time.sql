WITH first_reports AS (
    SELECT patient_id, condition_cd, min(modified_at) AS reported_at
    FROM codings
    WHERE patient_id IS NOT NULL AND condition_cd IS NOT NULL
    GROUP BY ALL
)
SELECT city AS patient_city, condition_cd, count(*) AS new_patients
FROM (
    SELECT DISTINCT ON (f.patient_id, condition_cd) condition_cd, city
    FROM first_reports f
    LEFT JOIN records r ON r.patient_id = f.patient_id AND r.modified_at <= reported_at
    ORDER BY modified_at DESC, bundle_id DESC, entry_pos
)
GROUP BY ALL
