SELECT date_trunc('month', make_timestamp(epoch_us(parsed.loaded_at)))::DATE AS load_month,
    count(DISTINCT bundle_id) AS bundle_rows,
    count(*) FILTER (entry_pos IS NULL) AS empty_bundles,
    count(entry_pos) AS entries,
    count(*) FILTER (is_patient) AS patient_entries,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_condition) AS condition_entries,
    sum(if(is_condition, len(coding_list), 0))::BIGINT AS condition_rows,
    sum(if(
        is_condition AND parsed.patient_id IN (SELECT patient_id FROM known_patients),
        len(coding_list),
        0
    ))::BIGINT AS reported_rows
FROM parsed LEFT JOIN entries USING (bundle_id)
GROUP BY load_month
