SELECT bundle_id, entry_pos, patient_id,
    len(identifier_list) = 0 AS lacks_identifier,
    len(extension_list) = 0 AS lacks_extension,
    len(address_list) = 0 AS lacks_address,
    EXISTS (FROM records WHERE records.patient_id = dropped.patient_id) AS rescued,
    (SELECT count(*)::INT FROM condition_entries c WHERE c.bundle_id = dropped.bundle_id)
        AS condition_entries
FROM entries dropped
WHERE is_patient AND NOT is_record
