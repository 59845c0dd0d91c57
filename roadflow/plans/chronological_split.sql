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
    FROM u c CROSS JOIN range(0, 25) o(k)
    LEFT JOIN u q ON q.location_id = c.location_id AND q.datetime = c.datetime - to_hours(o.k)
),
m AS (
    SELECT location_id, datetime, max(v) FILTER (WHERE k = 1) AS lag_1, max(v) FILTER (WHERE k = 2) AS lag_2, max(v) FILTER (WHERE k = 3) AS lag_3, max(v) FILTER (WHERE k = 6) AS lag_6, max(v) FILTER (WHERE k = 12) AS lag_12, max(v) FILTER (WHERE k = 24) AS lag_24, CASE WHEN count(v) FILTER (WHERE k BETWEEN 1 AND 3) = 3 THEN sum(v) FILTER (WHERE k BETWEEN 1 AND 3) / 3 END AS rolling_mean_3, CASE WHEN count(v) FILTER (WHERE k BETWEEN 1 AND 6) = 6 THEN sum(v) FILTER (WHERE k BETWEEN 1 AND 6) / 6 END AS rolling_mean_6, CASE WHEN count(v) FILTER (WHERE k BETWEEN 1 AND 12) = 12 THEN sum(v) FILTER (WHERE k BETWEEN 1 AND 12) / 12 END AS rolling_mean_12
    FROM p GROUP BY location_id, datetime
),
fm AS (
    SELECT m.*, sin(2 * pi() * hour(m.datetime) / 24) AS hour_sin, cos(2 * pi() * hour(m.datetime) / 24) AS hour_cos,
           (isodow(m.datetime) - 1)::INTEGER AS day, u.temp_celsius, u.rain_1h, u.clouds_all, u.v AS label
    FROM m JOIN u USING (location_id, datetime)
    WHERE u.v IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
      AND lag_6 IS NOT NULL AND lag_12 IS NOT NULL AND lag_24 IS NOT NULL AND rolling_mean_3 IS NOT NULL
      AND rolling_mean_6 IS NOT NULL AND rolling_mean_12 IS NOT NULL AND u.temp_celsius IS NOT NULL
      AND u.rain_1h IS NOT NULL AND u.clouds_all IS NOT NULL
),
sp AS (
    SELECT fm.*, CASE WHEN row_number() OVER (PARTITION BY location_id ORDER BY datetime)
                          <= floor(0.8 * count(*) OVER (PARTITION BY location_id)) THEN 'train' ELSE 'test' END AS split
    FROM fm
)
SELECT location_id, datetime, split FROM sp
