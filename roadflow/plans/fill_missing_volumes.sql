WITH hours AS (
    SELECT location_id, date_trunc('hour', datetime) AS t,
           arg_max(CASE WHEN traffic_volume >= 0 THEN traffic_volume ELSE -1 END, (loaded_at, reading_id)) AS v
    FROM readings WHERE location_id IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT location_id, unnest(generate_series(min(t), max(t), INTERVAL 1 HOUR)) AS t FROM hours GROUP BY location_id
),
seen AS (SELECT location_id, t, v, isodow(t) AS d, hour(t) AS h FROM hours WHERE v >= 0),
near AS (
    SELECT g.location_id, g.t, s.v, b.v AS before, a.v AS after
    FROM (SELECT *, isodow(t) AS d, hour(t) AS h FROM grid) g
    LEFT JOIN seen s ON s.location_id = g.location_id AND s.t = g.t
    ASOF LEFT JOIN seen b ON b.location_id = g.location_id AND b.d = g.d AND b.h = g.h AND g.t > b.t
    ASOF LEFT JOIN seen a ON a.location_id = g.location_id AND a.d = g.d AND a.h = g.h AND g.t < a.t
)
SELECT location_id, t AS datetime,
       coalesce(v::DOUBLE, (before + after) / 2, before, after) AS volume,
       CASE WHEN v IS NOT NULL THEN 'observed' WHEN before IS NULL AND after IS NULL THEN 'none'
            ELSE 'estimated' END AS source
FROM near
