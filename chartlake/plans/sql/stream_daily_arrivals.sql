SELECT make_timestamp(epoch_us(parsed.modified_at))::DATE AS modified_day,
    count(DISTINCT bundle_id) AS bundle_rows,
    count(entry_pos) AS entries,
    count(*) FILTER (is_condition) AS condition_entries,
    count(DISTINCT bundle_id) FILTER (
        epoch_us(parsed.loaded_at) - epoch_us(parsed.modified_at) > 86_400_000_000
    ) AS late_rows,
    max(parsed.loaded_at) AS last_loaded_at
FROM parsed LEFT JOIN entries USING (bundle_id)
GROUP BY modified_day
