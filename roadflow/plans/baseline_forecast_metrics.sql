WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
u AS (SELECT location_id, datetime, CASE WHEN traffic_volume >= 0 THEN traffic_volume END AS v,
             temp_celsius, rain_1h, clouds_all FROM cur),
p AS (
    SELECT c.location_id, m.method, c.v AS y, q.v AS yhat
    FROM u c CROSS JOIN (VALUES ('day', 24), ('week', 168)) m(method, k)
    JOIN u q ON q.location_id = c.location_id AND q.datetime = c.datetime - to_hours(m.k)
    WHERE c.v IS NOT NULL AND q.v IS NOT NULL
),
a AS (
    SELECT location_id, method, count(*) AS n, sum((y - yhat)::HUGEINT * (y - yhat)) AS sse,
           sum(abs(y - yhat)) AS sae, sum(y::HUGEINT) AS sy, sum(y::HUGEINT * y) AS syy
    FROM p GROUP BY 1, 2
)
SELECT location_id, method, n, sqrt(sse::DOUBLE / n) AS rmse, sae::DOUBLE / n AS mae,
       CASE WHEN n * syy - sy * sy <> 0 THEN 1.0 - (n * sse)::DOUBLE / (n * syy - sy * sy)::DOUBLE END AS r2
FROM a
