WITH h AS (
    SELECT DISTINCT location_id, date_trunc('hour', datetime) AS hour FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
),
p AS (SELECT location_id, hour, lag(hour) OVER (PARTITION BY location_id ORDER BY hour) AS prev FROM h)
SELECT location_id, prev + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', prev, hour) - 1 AS hours
FROM p WHERE prev IS NOT NULL AND date_diff('hour', prev, hour) > 1
