SELECT bundle_id, entry_pos, coding_pos, c.patient_id, c.condition_id, condition_cd,
    coalesce(condition_desc, upper(c.resource ->> '$.code.text')) AS condition_label
FROM condition_entries c LEFT JOIN codings USING (bundle_id, entry_pos)
