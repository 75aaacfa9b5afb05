WITH ssns AS (
    SELECT bundle_id, entry_pos, number AS ssn
    FROM identifiers
    WHERE kind = 'Social Security Number' AND number <> ''
),
leaks AS (
    SELECT bundle_id, entry_pos, 'SSN_IN_IDENTIFIER' AS leak
    FROM ssns JOIN identifiers USING (bundle_id, entry_pos)
    WHERE kind IN ('Medical Record Number', 'Driver''s License', 'Passport Number')
        AND contains(number, ssn)
    UNION
    SELECT bundle_id, entry_pos, 'SSN_IN_ADDRESS'
    FROM ssns JOIN addresses USING (bundle_id, entry_pos),
        unnest(json_extract_string(address, '$.line[*]')) lines(line)
    WHERE contains(line, ssn)
    UNION
    SELECT bundle_id, entry_pos, 'BIRTH_CITY_IS_CITY'
    FROM extensions JOIN addresses USING (bundle_id, entry_pos)
    WHERE kind = 'birthPlace' AND upper(item ->> '$.valueAddress.city') = city AND city <> ''
    UNION
    SELECT bundle_id, entry_pos, 'BIRTH_SEX_IS_SEX'
    FROM extensions JOIN records USING (bundle_id, entry_pos)
    WHERE kind = 'us-core-birthsex' AND sex IN ('MALE', 'FEMALE')
        AND (item ->> '$.valueCode') = sex[1]
)
SELECT patient_id, leak, count(*) AS records
FROM leaks JOIN parsed USING (bundle_id)
WHERE patient_id IS NOT NULL
GROUP BY ALL
