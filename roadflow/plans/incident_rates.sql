WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
)
SELECT hour(datetime)::INTEGER AS hour, upper(substr(trim(weather_main), 1, 1)) || lower(substr(trim(weather_main), 2)) AS weather_main,
       count(*) AS readings, sum(incident_flag) AS incidents, sum(incident_flag) / count(*) AS rate
FROM cur WHERE incident_flag IS NOT NULL
GROUP BY 1, 2
