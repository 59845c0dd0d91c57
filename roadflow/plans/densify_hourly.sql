WITH r AS (
    SELECT location_id, date_trunc('hour', datetime) AS hour, traffic_volume, loaded_at, reading_id
    FROM readings WHERE location_id IS NOT NULL AND datetime IS NOT NULL
),
l AS (
    SELECT location_id, hour, traffic_volume FROM r
    QUALIFY row_number() OVER (PARTITION BY location_id, hour ORDER BY loaded_at DESC, reading_id DESC) = 1
),
b AS (SELECT location_id, min(hour) AS f, max(hour) AS t FROM l GROUP BY 1),
g AS (SELECT location_id, unnest(generate_series(f, t, INTERVAL 1 HOUR)) AS datetime FROM b)
SELECT g.location_id, g.datetime, l.traffic_volume, l.hour IS NOT NULL AS present
FROM g LEFT JOIN l ON l.location_id = g.location_id AND l.hour = g.datetime
