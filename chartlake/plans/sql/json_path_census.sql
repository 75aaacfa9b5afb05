WITH RECURSIVE walk(bundle_id, modified_at, resource_type, path, value) AS (
    SELECT bundle_id, modified_at, resource_type, NULL::VARCHAR, resource
    FROM entries
    WHERE json_type(resource) = 'OBJECT'
    UNION ALL
    SELECT bundle_id, modified_at, resource_type,
        if(json_type(walk.value) = 'ARRAY', walk.path || '[]', concat_ws('.', walk.path, item.key)),
        item.value
    FROM walk, json_each(walk.value) item
    WHERE json_type(walk.value) IN ('OBJECT', 'ARRAY')
)
SELECT resource_type, path,
    CASE
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(value))
    END AS kind,
    count(*) AS occurrences, count(DISTINCT bundle_id) AS bundle_count,
    min(modified_at) AS first_seen
FROM walk
WHERE path IS NOT NULL
GROUP BY ALL
