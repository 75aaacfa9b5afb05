WITH RECURSIVE links AS (
    SELECT DISTINCT a.patient_id AS near, b.patient_id AS far
    FROM identifiers a JOIN identifiers b USING (kind, number)
    WHERE regexp_matches(number, '[1-9]') AND kind IN (
        'Medical Record Number', 'Social Security Number', 'Driver''s License', 'Passport Number'
    )
),
reached(patient_id, near) AS (
    SELECT patient_id, patient_id FROM known_patients
    UNION
    SELECT patient_id, far FROM reached JOIN links USING (near)
)
SELECT patient_id, min(near) AS cluster_id, count(*) OVER (PARTITION BY min(near)) AS cluster_size
FROM reached
GROUP BY patient_id
