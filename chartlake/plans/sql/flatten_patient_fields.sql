SELECT bundle_id, entry_pos, item.key AS field,
    CASE
        WHEN item.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN item.type = 'VARCHAR' THEN 'string'
        ELSE lower(item.type)
    END AS kind,
    CASE
        WHEN kind = 'number' THEN regexp_replace(item.value ->> '$', '\.0$', '')
        WHEN kind IN ('string', 'boolean') THEN item.value ->> '$'
    END AS value,
    CASE kind
        WHEN 'array' THEN json_array_length(item.value)::INT
        WHEN 'object' THEN len(json_keys(item.value))::INT
    END AS size
FROM entries, json_each(resource) item
WHERE is_patient
