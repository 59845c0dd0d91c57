WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
jams AS (
    SELECT c.location_id, c.datetime, least(1.0::DOUBLE, c.traffic_volume / (s.lanes * 1800)) AS ratio
    FROM cur c JOIN sites s ON s.location_id = c.location_id AND s.lanes > 0
    WHERE 100 * c.traffic_volume > 75 * s.lanes * 1800
),
runs AS (
    SELECT j.*, sum(CASE WHEN p.ratio IS NULL THEN 1 ELSE 0 END)
                OVER (PARTITION BY j.location_id, minute(j.datetime), second(j.datetime) ORDER BY j.datetime) AS run
    FROM jams j LEFT JOIN jams p ON p.location_id = j.location_id AND p.datetime = j.datetime - INTERVAL 1 HOUR
)
SELECT location_id, min(datetime) AS episode_start, max(datetime) AS episode_end, count(*) AS hours,
       count(*) FILTER (ratio > 0.90) AS severe_hours, max(ratio) AS peak_ratio
FROM runs GROUP BY location_id, minute(datetime), second(datetime), run
