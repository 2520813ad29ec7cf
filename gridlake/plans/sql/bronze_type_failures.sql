-- The landed values that are present and do not fit their declared type.
SELECT path, record_index, field, entity, expected_type, raw_value
FROM landed_values
WHERE raw_value IS NOT NULL AND fitting IS NULL
