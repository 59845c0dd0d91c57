WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
u AS (SELECT location_id, datetime, CASE WHEN traffic_volume >= 0 THEN traffic_volume END AS v,
             temp_celsius, rain_1h, clouds_all FROM cur),
e AS (
    SELECT c.location_id, c.datetime, ((c.v - q.v)::DOUBLE) * ((c.v - q.v)::DOUBLE) AS error
    FROM u c JOIN u q ON q.location_id = c.location_id AND q.datetime = c.datetime - INTERVAL 168 HOUR
    WHERE c.v IS NOT NULL AND q.v IS NOT NULL
),
t AS (SELECT location_id, quantile_cont(error, 0.95) AS threshold FROM e GROUP BY 1)
SELECT e.location_id, e.datetime, e.error, t.threshold FROM e JOIN t USING (location_id) WHERE e.error > t.threshold
