WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
marked AS (
    SELECT c.location_id, c.datetime, c.traffic_volume AS v,
           CASE WHEN p.traffic_volume = c.traffic_volume THEN 0 ELSE 1 END AS begins
    FROM cur c LEFT JOIN cur p ON p.location_id = c.location_id AND p.datetime = c.datetime - INTERVAL 1 HOUR
    WHERE c.traffic_volume > 0
),
runs AS (
    SELECT *, sum(begins) OVER (PARTITION BY location_id, minute(datetime), second(datetime)
                                ORDER BY datetime) AS run
    FROM marked
)
SELECT location_id, min(datetime) AS run_start, max(datetime) AS run_end, count(*) AS hours, min(v) AS traffic_volume
FROM runs GROUP BY location_id, minute(datetime), second(datetime), run HAVING count(*) > 1
