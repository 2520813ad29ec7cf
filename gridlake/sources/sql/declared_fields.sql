-- The fields that silver declares for each entity, with their types.
SELECT entity, expected_type, unnest(fields) AS field
FROM (VALUES
    ('sessions', 'bigint', ['session_key', 'meeting_key', 'circuit_key']),
    ('sessions', 'int', ['year']),
    ('sessions', 'timestamp', ['date_start', 'date_end']),
    ('sessions', 'string',
     ['session_name', 'session_type', 'circuit_short_name', 'country_name', 'location']),
    ('drivers', 'bigint', ['session_key', 'meeting_key', 'driver_number']),
    ('drivers', 'string',
     ['name_acronym', 'full_name', 'team_name', 'team_colour', 'country_code', 'headshot_url']),
    ('laps', 'bigint', ['session_key', 'meeting_key', 'driver_number']),
    ('laps', 'int', ['lap_number']),
    ('laps', 'double',
     ['lap_duration', 'duration_sector_1', 'duration_sector_2', 'duration_sector_3',
      'i1_speed', 'i2_speed', 'st_speed']),
    ('laps', 'boolean', ['is_pit_out_lap']),
    ('laps', 'timestamp', ['date_start']),
    ('pit_stops', 'bigint', ['session_key', 'meeting_key', 'driver_number']),
    ('pit_stops', 'int', ['lap_number']),
    ('pit_stops', 'double', ['pit_duration']),
    ('pit_stops', 'timestamp', ['date']),
    ('positions', 'bigint', ['session_key', 'meeting_key', 'driver_number']),
    ('positions', 'int', ['position']),
    ('positions', 'timestamp', ['date'])
) AS declared(entity, expected_type, fields)
