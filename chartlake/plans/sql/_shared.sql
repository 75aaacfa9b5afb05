WITH
parsed AS (
    SELECT bundle_id, source_file, modified_at, loaded_at,
        document ->> '$.entry[0].fullUrl' AS patient_id,
        coalesce(json_extract(document, '$.entry[*]'), []) AS entry_list
    FROM (
        SELECT *,
            try_cast(json_string AS JSON) AS well_formed,
            list_append(json_keys(well_formed, '$..*'), json_keys(well_formed)) AS key_lists,
            list_bool_and([len(keys) = list_unique(keys) FOR keys IN key_lists]) AS no_key_twice,
            CASE WHEN no_key_twice THEN well_formed END AS document
        FROM bundles
    )
),
entries AS (
    SELECT *,
        entry ->> '$.fullUrl' AS full_url,
        json_extract(entry, '$.resource') AS resource,
        upper(entry ->> '$.resource.resourceType') AS resource_type,
        coalesce(json_extract(entry, '$.resource.identifier[*]'), []) AS identifier_list,
        coalesce(json_extract(entry, '$.resource.extension[*]'), []) AS extension_list,
        coalesce(json_extract(entry, '$.resource.address[*]'), []) AS address_list,
        coalesce(json_extract(entry, '$.resource.code.coding[*]'), []) AS coding_list,
        coalesce(resource_type = 'PATIENT', false) AS is_patient,
        is_patient AND least(len(identifier_list), len(extension_list), len(address_list)) > 0
            AS is_record,
        coalesce(upper(entry ->> '$.request.url') = 'CONDITION', false) AS is_condition,
        [
            try_cast(regexp_extract(written, '^\d{4}-\d{2}-\d{2}') AS DATE)
            FOR written IN json_extract_string(entry, [
                '$.resource.birthDate', '$.resource.deceasedDateTime', '$.resource.assertedDate',
                '$.resource.onsetDateTime', '$.resource.abatementDateTime'
            ])
        ] AS days
    FROM (
        SELECT * EXCLUDE (entry_list),
            unnest(entry_list) AS entry, (generate_subscripts(entry_list, 1) - 1)::INT AS entry_pos
        FROM parsed
    )
),
addresses AS (
    SELECT bundle_id, entry_pos, address_pos, patient_id, is_record, address,
        upper(address ->> '$.line[0]') AS line1,
        upper(address ->> '$.line[1]') AS line2,
        upper(address ->> '$.line[2]') AS line3,
        upper(address ->> '$.city') AS city,
        upper(address ->> '$.state') AS state,
        upper(address ->> '$.country') AS country,
        address ->> '$.postalCode' AS postal_cd,
        [
            {axis: slot ->> '$.url', degrees: try_cast(slot ->> '$.valueDecimal' AS DOUBLE)}
            FOR slot IN json_extract(address, '$.extension[0].extension[*]')[1:2]
        ] AS slots,
        list_any_value([slot.degrees FOR slot IN slots IF slot.axis = 'latitude']) AS latitude,
        list_any_value([slot.degrees FOR slot IN slots IF slot.axis = 'longitude']) AS longitude
    FROM (
        SELECT *, unnest(address_list) AS address,
            (generate_subscripts(address_list, 1) - 1)::INT AS address_pos
        FROM entries
        WHERE is_patient
    )
),
records AS (
    SELECT entries.*, line1, line2, line3, city, state, country, postal_cd, latitude, longitude,
        upper(resource ->> '$.name[0].family') AS last_nm,
        upper(resource ->> '$.name[0].given[0]') AS first_nm,
        upper(resource ->> '$.gender') AS sex,
        days[1] AS birth,
        days[2] AS death
    FROM entries JOIN addresses USING (bundle_id, entry_pos)
    WHERE entries.is_record AND address_pos = 0
),
first_records AS (
    SELECT DISTINCT ON (patient_id) * FROM records ORDER BY bundle_id, entry_pos
),
known_patients AS (FROM first_records WHERE patient_id IS NOT NULL),
newest_records AS (
    SELECT DISTINCT ON (patient_id) *
    FROM records
    WHERE patient_id IS NOT NULL
    ORDER BY modified_at DESC, bundle_id DESC, entry_pos
),
identifiers AS (
    SELECT bundle_id, entry_pos, patient_id,
        item ->> '$.type.text' AS kind, item ->> '$.value' AS number
    FROM records, unnest(identifier_list) items(item)
),
extensions AS (
    SELECT bundle_id, entry_pos, patient_id, item,
        regexp_extract(item ->> '$.url', '^http://fhir\.example/StructureDefinition/(.*)$', 1)
            AS kind,
        item ->> '$.extension[0].valueCoding.display' AS category,
        CASE json_type(item, '$.valueDecimal')
            WHEN 'DOUBLE' THEN regexp_replace(item ->> '$.valueDecimal', '\.0$', '')
            ELSE item ->> '$.valueDecimal'
        END AS amount
    FROM records, unnest(extension_list) items(item)
),
patient_identifiers AS (
    SELECT patient_id,
        min(number) FILTER (kind = 'Medical Record Number') AS patient_mrn,
        min(number) FILTER (kind = 'Social Security Number') AS patient_ssn,
        min(number) FILTER (kind = 'Driver''s License') AS patient_drivers_license_num,
        min(number) FILTER (kind = 'Passport Number') AS patient_passport_num
    FROM identifiers
    GROUP BY ALL
),
patient_extensions AS (
    SELECT patient_id AS extended_id,
        CASE min(item ->> '$.valueCode') FILTER (kind = 'us-core-birthsex')
            WHEN 'M' THEN 'MALE' WHEN 'F' THEN 'FEMALE' ELSE 'UNKNOWN'
        END AS birth_sex,
        upper(min(category) FILTER (kind = 'us-core-race')) AS race,
        upper(min(category) FILTER (kind = 'us-core-ethnicity')) AS ethnicity,
        upper(min(item ->> '$.valueAddress.city') FILTER (kind = 'birthPlace')) AS birth_city,
        upper(min(item ->> '$.valueAddress.state') FILTER (kind = 'birthPlace')) AS birth_state,
        upper(min(item ->> '$.valueAddress.country') FILTER (kind = 'birthPlace')) AS birth_country,
        upper(min(item ->> '$.valueString') FILTER (kind = 'patient-mothersMaidenName')) AS maiden,
        min(amount) FILTER (kind = 'disability-adjusted-life-years') AS daly,
        min(amount) FILTER (kind = 'quality-adjusted-life-years') AS qaly
    FROM extensions
    GROUP BY ALL
),
smallest_values AS (
    FROM patient_identifiers JOIN patient_extensions ON patient_id IS NOT DISTINCT FROM extended_id
),
patient_model AS (
    SELECT smallest.patient_id, patient_mrn, patient_ssn, patient_drivers_license_num,
        patient_passport_num,
        last_nm AS patient_last_nm,
        first_nm AS patient_first_nm,
        upper(resource ->> '$.name[0].prefix[0]') AS patient_nm_prefix,
        sex AS patient_sex,
        birth_sex AS patient_birth_sex,
        race AS patient_core_race,
        ethnicity AS patient_core_ethnicity,
        CASE resource ->> '$.maritalStatus.text'
            WHEN 'M' THEN 'MARRIED'
            WHEN 'S' THEN 'SINGLE'
            ELSE upper(resource ->> '$.maritalStatus.text')
        END AS patient_marital_status,
        birth AS patient_birth_dt,
        coalesce(upper(resource ->> '$.multipleBirthBoolean'), 'UNKNOWN')
            AS patient_multiple_birth_ind,
        birth_city AS patient_birth_city,
        birth_country AS patient_birth_country,
        birth_state AS patient_birth_state,
        death AS patient_death_dt,
        if(death IS NULL, 'UNKNOWN', 'TRUE') AS patient_deceased_ind,
        maiden AS patient_mothers_maiden_name,
        line1 AS patient_addr_line1,
        line2 AS patient_addr_line2,
        line3 AS patient_addr_line3,
        city AS patient_city,
        state AS patient_state,
        country AS patient_country,
        postal_cd AS patient_postal_cd,
        latitude AS patient_latitude,
        longitude AS patient_longitude,
        upper(daly) AS patient_disability_adjusted_life_years,
        upper(qaly) AS patient_quality_adjusted_life_years,
        1 AS patient_cnt
    FROM smallest_values smallest
    JOIN first_records ON smallest.patient_id IS NOT DISTINCT FROM first_records.patient_id
),
condition_entries AS (
    SELECT *,
        full_url AS condition_id,
        upper(resource ->> '$.clinicalStatus') AS clinical_status,
        days[3] AS asserted_dttm,
        days[4] AS onset_dttm,
        days[5] AS abatement_dttm
    FROM entries
    WHERE is_condition
),
codings AS (
    SELECT *, coding ->> '$.code' AS condition_cd, upper(coding ->> '$.display') AS condition_desc
    FROM (
        SELECT *, unnest(coding_list) AS coding,
            (generate_subscripts(coding_list, 1) - 1)::INT AS coding_pos
        FROM condition_entries
    )
),
patient_codes AS (
    SELECT patient_id, condition_cd, min(onset_dttm) AS first_onset
    FROM codings
    WHERE patient_id IS NOT NULL AND condition_cd IS NOT NULL
    GROUP BY ALL
),
condition_cases AS (
    SELECT patient_id, condition_id, condition_cd,
        min(onset_dttm) AS onset, max(abatement_dttm) AS abatement
    FROM codings
    WHERE patient_id IS NOT NULL AND condition_id IS NOT NULL AND condition_cd IS NOT NULL
    GROUP BY ALL
),
replayed AS (
    SELECT statement_id, session_id, issued_at, kind, patient_id,
        coalesce(last_value(if(kind = 'use_role', role_name, NULL) IGNORE NULLS) OVER (
            PARTITION BY session_id ORDER BY issued_at, statement_id
        ), 'PUBLIC') AS role_name
    FROM (SELECT DISTINCT * FROM session_statements)
),
policies AS (
    SELECT DISTINCT ON (upper(policy_name)) * REPLACE (upper(policy_name) AS policy_name)
    FROM (
        FROM policy_statements
        QUALIFY create_mode = 'replace' OR 1 = row_number() OVER (
            PARTITION BY upper(policy_name) ORDER BY issued_at, policy_statement_id
        )
    )
    ORDER BY issued_at DESC, policy_statement_id DESC
),
bindings AS (
    SELECT DISTINCT ON (1, 2)
        lower(view_name) AS view_name, lower(column_name) AS column_name,
        upper(policy_name) AS policy_name
    FROM policy_bindings
    ORDER BY bound_at DESC, binding_id DESC
)
