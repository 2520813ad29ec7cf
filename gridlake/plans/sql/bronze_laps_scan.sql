-- Every landed lap, typed, with its origin.
SELECT path, season, round_number, ingested_at,
       fields['session_key']::bigint AS session_key,
       fields['meeting_key']::bigint AS meeting_key,
       fields['driver_number']::bigint AS driver_number,
       fields['lap_number']::integer AS lap_number,
       fields['lap_duration']::double AS lap_duration,
       fields['duration_sector_1']::double AS duration_sector_1,
       fields['duration_sector_2']::double AS duration_sector_2,
       fields['duration_sector_3']::double AS duration_sector_3,
       fields['i1_speed']::double AS i1_speed,
       fields['i2_speed']::double AS i2_speed,
       fields['st_speed']::double AS st_speed,
       fields['is_pit_out_lap']::boolean AS is_pit_out_lap,
       fields['date_start']::timestamptz::timestamp AS date_start
FROM landed_rows
WHERE entity = 'laps'
