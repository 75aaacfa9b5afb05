SELECT account_id, fetched_at,
    replace(item.value ->> '$.host', '.warehouse.example', '') AS account_identifier
FROM account_allowlists, json_each(if(json_valid(allowlist), allowlist, '[]')) item
WHERE (item.value ->> '$.type') = 'DEPLOYMENT_REGIONLESS'
