WITH seen AS (
    SELECT field, entry_pos, resource ->> ('$.' || field) AS value,
        count(value) OVER (PARTITION BY field, value) AS frequency
    FROM unnest([
        'gender', 'birthDate', 'deceasedDateTime', 'multipleBirthBoolean', 'maritalStatus.text',
        'name[0].family', 'address[0].city', 'address[0].state', 'address[0].postalCode'
    ]) fields(field)
    LEFT JOIN entries ON is_patient
)
SELECT field,
    count(entry_pos) AS entries,
    count(entry_pos) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(DISTINCT value) AS distinct_count,
    first(value ORDER BY frequency DESC, value) AS top_value,
    max(frequency) AS top_count
FROM seen
GROUP BY field
