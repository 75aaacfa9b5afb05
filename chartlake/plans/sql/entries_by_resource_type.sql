SELECT bundle_id, entry_pos, patient_id, full_url, resource_type,
    entry ->> '$.request.url' AS request_url, coding_list[1] ->> '$.code' AS first_code
FROM entries
