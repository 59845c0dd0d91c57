WITH r AS (SELECT * FROM readings WHERE location_id IS NOT NULL AND datetime IS NOT NULL),
w AS (
    SELECT * FROM r
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY loaded_at DESC, reading_id DESC) = 1
),
s AS (
    SELECT location_id, datetime, count(DISTINCT reading_id) AS versions, min(loaded_at) AS first_loaded_at
    FROM r GROUP BY 1, 2
)
SELECT w.location_id, w.datetime, w.reading_id, w.traffic_volume, w.occupancy_pct, w.avg_speed_kmh,
       w.incident_flag, w.weather_main, w.weather_desc, w.loaded_at, s.versions, s.first_loaded_at
FROM w JOIN s USING (location_id, datetime)
