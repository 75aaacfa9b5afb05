WITH expected AS (
    SELECT name, 'http://fhir.example/StructureDefinition/' || name AS url
    FROM unnest([
        'us-core-birthsex', 'us-core-race', 'us-core-ethnicity', 'birthPlace',
        'patient-mothersMaidenName', 'disability-adjusted-life-years', 'quality-adjusted-life-years'
    ]) names(name)
),
found AS (
    SELECT item ->> '$.url' AS url, count(*) AS elements,
        count(DISTINCT (bundle_id, entry_pos)) AS holders
    FROM entries, unnest(extension_list) items(item)
    WHERE is_patient
    GROUP BY ALL
),
compared AS (FROM found FULL JOIN expected USING (url))
SELECT compared.url AS extension_url,
    CASE
        WHEN compared.name IS NOT NULL THEN if(elements IS NULL, 'ABSENT', 'MATCHED')
        ELSE if(alike.name IS NULL, 'UNUSED', 'NEAR_MISS')
    END AS status,
    alike.name AS expected_name,
    coalesce(elements, 0) AS occurrences,
    coalesce(holders, 0) AS patient_entries,
    coalesce(holders / (SELECT count(*) FROM entries WHERE is_patient), 0) AS coverage
FROM compared
LEFT JOIN expected alike ON upper(alike.name) = upper(string_split(compared.url, '/')[-1])
