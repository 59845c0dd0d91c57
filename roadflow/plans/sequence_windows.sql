WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
u AS (SELECT location_id, datetime, CASE WHEN traffic_volume >= 0 THEN traffic_volume END AS v,
             temp_celsius, rain_1h, clouds_all FROM cur),
st AS (
    SELECT location_id, datetime,
           CASE WHEN v IS NOT NULL AND temp_celsius IS NOT NULL AND rain_1h IS NOT NULL
                THEN [v::DOUBLE, sin(2 * pi() * hour(datetime) / 24), cos(2 * pi() * hour(datetime) / 24),
                      temp_celsius, rain_1h] END AS step
    FROM u
),
p AS (
    SELECT c.location_id, c.datetime, o.k, q.step
    FROM u c CROSS JOIN range(1, 25) o(k)
    LEFT JOIN st q ON q.location_id = c.location_id AND q.datetime = c.datetime - to_hours(o.k)
    WHERE c.v IS NOT NULL
),
w AS (
    SELECT location_id, datetime, list(step ORDER BY k DESC) AS window, count(step) AS n
    FROM p GROUP BY location_id, datetime
)
SELECT w.location_id, w.datetime, u.v AS label, w.window
FROM w JOIN u USING (location_id, datetime) WHERE w.n = 24
