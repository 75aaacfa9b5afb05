SELECT * EXCLUDE (is_record, address, slots) FROM addresses
