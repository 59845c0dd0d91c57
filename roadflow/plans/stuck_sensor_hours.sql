WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
u AS (SELECT location_id, datetime, CASE WHEN traffic_volume >= 0 THEN traffic_volume END AS v FROM cur)
SELECT c.location_id, c.datetime, c.v AS traffic_volume
FROM u c
JOIN u a ON a.location_id = c.location_id AND a.datetime = c.datetime - INTERVAL 1 HOUR
JOIN u b ON b.location_id = c.location_id AND b.datetime = c.datetime - INTERVAL 2 HOUR
WHERE c.v IS NOT NULL AND c.v <> 0 AND a.v = c.v AND b.v = c.v
