-- Every landed record as a map `fields` from declared field to fitting text.
SELECT path, entity, season, round_number, ingested_at, record_index,
       map_from_entries(list((field, fitting))) AS fields
FROM landed_values
GROUP BY ALL
