WITH sightings AS (
    SELECT DISTINCT ON (patient_id, modified_at)
        *, to_json([line1, city, state, postal_cd]) AS whole_address
    FROM records
    WHERE patient_id IS NOT NULL
    ORDER BY bundle_id DESC, entry_pos
),
moves AS (
    FROM sightings
    QUALIFY whole_address IS DISTINCT FROM
        lag(whole_address) OVER (PARTITION BY patient_id ORDER BY modified_at)
)
SELECT patient_id, row_number() OVER in_time::INT AS version, line1, city, state, postal_cd,
    modified_at AS valid_from, lead(modified_at) OVER in_time AS valid_to
FROM moves
WINDOW in_time AS (PARTITION BY patient_id ORDER BY modified_at)
