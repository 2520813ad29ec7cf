-- Every declared field of every landed record: its text, and `fitting` if the text fits its type.
SELECT * EXCLUDE (record),
       CASE WHEN expected_type = 'string' THEN raw_value
            WHEN expected_type = 'double' AND isfinite(number) THEN raw_value
            WHEN expected_type = 'boolean' AND raw_value IN ('true', 'false') THEN raw_value
            WHEN expected_type = 'timestamp' THEN try_cast(raw_value AS timestamptz)::varchar
            WHEN expected_type = 'int' AND number = floor(number)
                THEN try_cast(raw_value AS integer)::varchar
            WHEN expected_type = 'bigint' AND number = floor(number)
                THEN try_cast(raw_value AS bigint)::varchar
       END AS fitting
FROM (
    SELECT *, json_extract_string(record, field) AS raw_value,
           try_cast(raw_value AS double) AS number
    FROM landed_records
    JOIN declared_fields USING (entity))
