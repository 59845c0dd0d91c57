WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
w AS (
    SELECT location_id, datetime, CASE WHEN traffic_volume >= 0 THEN traffic_volume END AS v,
           upper(trim(weather_main)[1]) || lower(trim(weather_main)[2:]) AS c
    FROM cur
),
phases AS (
    SELECT w.*, CASE WHEN a.c <> w.c THEN 1 WHEN a.c = w.c AND b.c <> w.c THEN 2
                     WHEN a.c = w.c AND b.c = w.c AND d.c <> w.c THEN 3
                     WHEN a.c = w.c AND b.c = w.c AND d.c = w.c THEN 0 END AS phase
    FROM w
    LEFT JOIN w a ON a.location_id = w.location_id AND a.datetime = w.datetime - INTERVAL 1 HOUR
    LEFT JOIN w b ON b.location_id = w.location_id AND b.datetime = w.datetime - INTERVAL 2 HOUR
    LEFT JOIN w d ON d.location_id = w.location_id AND d.datetime = w.datetime - INTERVAL 3 HOUR
),
usual AS (SELECT location_id, isodow(datetime) AS d, hour(datetime) AS h, avg(v) AS mean FROM w GROUP BY ALL)
SELECT c AS weather_main, phase, count(*) AS readings, avg(v) AS avg_traffic, avg(mean) AS typical_traffic
FROM phases p JOIN usual u ON u.location_id = p.location_id AND u.d = isodow(datetime) AND u.h = hour(datetime)
WHERE v IS NOT NULL AND phase IS NOT NULL GROUP BY 1, 2
