WITH seen AS (
    SELECT patient_id,
        unnest(['last_nm', 'sex', 'marital_status', 'birth_dt']) AS field,
        unnest([
            last_nm, sex, upper(resource ->> '$.maritalStatus.text'), resource ->> '$.birthDate'
        ]) AS value
    FROM records
    UNION
    SELECT patient_id, unnest(['city', 'postal_cd']), unnest([city, postal_cd])
    FROM addresses
    WHERE is_record
)
SELECT patient_id, field, count(*) AS variants, bool_or(value IS NULL) AS has_null,
    min(value) AS min_value, max(value) AS max_value
FROM seen
WHERE patient_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
