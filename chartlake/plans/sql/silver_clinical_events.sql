WITH events AS (
    SELECT *,
        CASE resource_type
            WHEN 'ENCOUNTER' THEN json_extract(resource, '$.class')
            WHEN 'IMMUNIZATION' THEN json_extract(resource, '$.vaccineCode.coding[0]')
            ELSE json_extract(resource, '$.code.coding[0]')
        END AS coding,
        CASE resource_type
            WHEN 'ENCOUNTER' THEN resource ->> '$.period.start'
            WHEN 'OBSERVATION' THEN resource ->> '$.effectiveDateTime'
            WHEN 'PROCEDURE' THEN resource ->> '$.performedDateTime'
            WHEN 'IMMUNIZATION' THEN resource ->> '$.date'
            ELSE resource ->> '$.assertedDate'
        END AS written_date,
        CASE resource_type
            WHEN 'ALLERGYINTOLERANCE' THEN resource ->> '$.clinicalStatus'
            ELSE resource ->> '$.status'
        END AS status
    FROM entries
    WHERE resource_type
        IN ('ENCOUNTER', 'OBSERVATION', 'PROCEDURE', 'IMMUNIZATION', 'ALLERGYINTOLERANCE')
)
SELECT bundle_id, entry_pos, patient_id, full_url AS event_id, resource_type AS event_type,
    coding ->> '$.code' AS event_cd,
    upper(coding ->> '$.display') AS event_desc,
    try_cast(regexp_extract(written_date, '^\d{4}-\d{2}-\d{2}') AS DATE) AS event_dt,
    upper(status) AS event_status,
    CASE WHEN json_type(resource, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(resource ->> '$.valueQuantity.value' AS DOUBLE)
    END AS quantity,
    resource ->> '$.valueQuantity.unit' AS unit
FROM events
