WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
u AS (SELECT location_id, datetime, CASE WHEN traffic_volume >= 0 THEN traffic_volume END AS v,
             temp_celsius, rain_1h, clouds_all FROM cur),
p AS (
    SELECT c.location_id, c.datetime, o.k, q.v
    FROM u c CROSS JOIN range(1, 25) o(k)
    LEFT JOIN u q ON q.location_id = c.location_id AND q.datetime = c.datetime - to_hours(o.k)
)
SELECT location_id, datetime, max(v) FILTER (WHERE k = 1) AS lag_1, max(v) FILTER (WHERE k = 2) AS lag_2, max(v) FILTER (WHERE k = 3) AS lag_3, max(v) FILTER (WHERE k = 6) AS lag_6, max(v) FILTER (WHERE k = 12) AS lag_12, max(v) FILTER (WHERE k = 24) AS lag_24
FROM p GROUP BY location_id, datetime
