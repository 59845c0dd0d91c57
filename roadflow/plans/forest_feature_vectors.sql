WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
cats AS (
    SELECT 'location_id' AS column_name, location_id AS value FROM cur
    UNION ALL SELECT 'weather_main', weather_main FROM cur
    UNION ALL SELECT 'season', CASE WHEN month(datetime) IN (12, 1, 2) THEN 'Winter'
                WHEN month(datetime) IN (3, 4, 5) THEN 'Spring'
                WHEN month(datetime) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END FROM cur
),
idx AS (
    SELECT column_name, value, count(*) AS frequency,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INTEGER AS idx
    FROM cats WHERE value IS NOT NULL GROUP BY 1, 2
),
f AS (
    SELECT c.location_id, c.datetime, c.traffic_volume AS label,
           hour(c.datetime)::DOUBLE AS hour, (isodow(c.datetime) - 1)::DOUBLE AS dow, month(c.datetime)::DOUBLE AS mon,
           CASE WHEN isodow(c.datetime) - 1 >= 5 THEN 1.0 ELSE 0.0 END AS wknd,
           CASE WHEN hour(c.datetime) BETWEEN 6 AND 9 OR hour(c.datetime) BETWEEN 15 AND 18 THEN 1.0 ELSE 0.0 END AS peak,
           CASE WHEN hour(c.datetime) >= 22 OR hour(c.datetime) <= 5 THEN 1.0 ELSE 0.0 END AS night,
           c.temp_celsius, c.rain_1h, c.snow_1h, c.clouds_all::DOUBLE AS clouds, c.humidity::DOUBLE AS hum,
           c.wind_speed, s.lanes::DOUBLE AS lanes,
           iw.idx::DOUBLE AS weather_idx, il.idx::DOUBLE AS loc_idx, iz.idx::DOUBLE AS season_idx
    FROM cur c
    LEFT JOIN sites s ON s.location_id = c.location_id
    LEFT JOIN idx iw ON iw.column_name = 'weather_main' AND iw.value = c.weather_main
    LEFT JOIN idx il ON il.column_name = 'location_id' AND il.value = c.location_id
    LEFT JOIN idx iz ON iz.column_name = 'season' AND iz.value = CASE WHEN month(c.datetime) IN (12, 1, 2) THEN 'Winter'
                WHEN month(c.datetime) IN (3, 4, 5) THEN 'Spring'
                WHEN month(c.datetime) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END
    WHERE c.traffic_volume >= 0
)
SELECT location_id, datetime, label,
       [hour, dow, mon, wknd, peak, night, temp_celsius, rain_1h, snow_1h, clouds, hum, wind_speed, lanes,
        weather_idx, loc_idx, season_idx] AS features
FROM f
WHERE temp_celsius IS NOT NULL AND rain_1h IS NOT NULL AND snow_1h IS NOT NULL AND clouds IS NOT NULL
  AND hum IS NOT NULL AND wind_speed IS NOT NULL AND lanes IS NOT NULL AND weather_idx IS NOT NULL
  AND loc_idx IS NOT NULL AND season_idx IS NOT NULL
