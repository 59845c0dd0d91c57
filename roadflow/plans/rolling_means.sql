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
    FROM u c CROSS JOIN range(0, 13) o(k)
    LEFT JOIN u q ON q.location_id = c.location_id AND q.datetime = c.datetime - to_hours(o.k)
)
SELECT location_id, datetime, CASE WHEN count(v) FILTER (WHERE k BETWEEN 0 AND 2) = 3 THEN sum(v) FILTER (WHERE k BETWEEN 0 AND 2) / 3 END AS rolling_mean_3, CASE WHEN count(v) FILTER (WHERE k BETWEEN 0 AND 5) = 6 THEN sum(v) FILTER (WHERE k BETWEEN 0 AND 5) / 6 END AS rolling_mean_6, CASE WHEN count(v) FILTER (WHERE k BETWEEN 0 AND 11) = 12 THEN sum(v) FILTER (WHERE k BETWEEN 0 AND 11) / 12 END AS rolling_mean_12, CASE WHEN count(v) FILTER (WHERE k BETWEEN 1 AND 3) = 3 THEN sum(v) FILTER (WHERE k BETWEEN 1 AND 3) / 3 END AS prior_mean_3, CASE WHEN count(v) FILTER (WHERE k BETWEEN 1 AND 6) = 6 THEN sum(v) FILTER (WHERE k BETWEEN 1 AND 6) / 6 END AS prior_mean_6, CASE WHEN count(v) FILTER (WHERE k BETWEEN 1 AND 12) = 12 THEN sum(v) FILTER (WHERE k BETWEEN 1 AND 12) / 12 END AS prior_mean_12
FROM p GROUP BY location_id, datetime
