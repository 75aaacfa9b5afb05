SELECT min(bundle_id) AS bundle_id, source_file, count(*) AS copies,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM bundles
GROUP BY source_file, json_string
