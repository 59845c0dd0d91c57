WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
)
SELECT location_id, (isodow(datetime) - 1)::INTEGER AS day_of_week, hour(datetime)::INTEGER AS hour,
       count(*) AS records, min(traffic_volume) AS min_traffic, max(traffic_volume) AS max_traffic,
       avg(traffic_volume) AS avg_traffic
FROM cur WHERE traffic_volume >= 0
GROUP BY 1, 2, 3
