SELECT DISTINCT ON (stage, file_name)
    stage, file_name, upload_id, modified_at,
    octet_length(content) AS size_bytes,
    md5(content) AS md5,
    count(*) OVER (PARTITION BY stage, file_name) AS uploads
FROM landing_files
WHERE content IS NOT NULL AND (file_name LIKE '%.json' OR file_name LIKE '%.json.gz')
ORDER BY uploaded_at DESC, upload_id DESC
