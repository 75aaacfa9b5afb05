SELECT * FROM bundles ORDER BY bundle_id LIMIT 5
