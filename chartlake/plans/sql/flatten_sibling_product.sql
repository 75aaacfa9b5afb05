SELECT bundle_id, entry_pos,
    i::INT AS identifier_pos, e::INT AS extension_pos, a::INT AS address_pos, patient_id,
    identifier_list[i + 1] ->> '$.type.text' AS identifier_type,
    extension_list[e + 1] ->> '$.url' AS extension_url,
    address_list[a + 1] ->> '$.city' AS city
FROM records,
    range(len(identifier_list)) identifier_places(i),
    range(len(extension_list)) extension_places(e),
    range(len(address_list)) address_places(a)
