WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
)
SELECT CASE WHEN month(datetime) IN (12, 1, 2) THEN 'Winter'
                WHEN month(datetime) IN (3, 4, 5) THEN 'Spring'
                WHEN month(datetime) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season, upper(substr(trim(weather_main), 1, 1)) || lower(substr(trim(weather_main), 2)) AS weather_main,
       CASE WHEN count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END) > 0 THEN (2 * 10 * sum(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)::HUGEINT + count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) // (2 * count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) / 10.0 END AS avg_traffic,
       CASE WHEN count(avg_speed_kmh) > 0 THEN sign(CAST(sum(CAST(avg_speed_kmh AS DECIMAL(18,6))) * 1000000 AS HUGEINT)) * ((2 * 10 * abs(CAST(sum(CAST(avg_speed_kmh AS DECIMAL(18,6))) * 1000000 AS HUGEINT)) + count(avg_speed_kmh) * 1000000) // (2 * count(avg_speed_kmh) * 1000000)) / 10.0 END AS avg_speed,
       count(*) AS occurrences
FROM cur GROUP BY 1, 2
