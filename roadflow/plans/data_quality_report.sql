WITH r AS (SELECT * FROM readings WHERE location_id IS NOT NULL),
d AS (SELECT DISTINCT * FROM r),
k AS (
    SELECT location_id, datetime FROM d WHERE datetime IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) > 1
),
a AS (
    SELECT r.location_id, count(*) AS rows,
           count(*) FILTER (WHERE r.traffic_volume IS NULL) AS null_volume,
           count(*) FILTER (WHERE r.datetime IS NOT NULL AND r.traffic_volume < 0) AS negative_volume,
           count(*) FILTER (WHERE r.datetime IS NOT NULL AND r.traffic_volume > s.lanes * 1800) AS over_capacity,
           count(*) FILTER (WHERE r.datetime IS NOT NULL AND r.loaded_at > r.datetime + INTERVAL 24 HOUR) AS late_rows,
           min(date_trunc('hour', r.datetime)) AS first_hour,
           max(date_trunc('hour', r.datetime)) AS last_hour,
           count(DISTINCT date_trunc('hour', r.datetime)) AS present
    FROM r LEFT JOIN sites s ON s.location_id = r.location_id
    GROUP BY r.location_id
)
SELECT a.location_id, a.rows,
       a.rows - (SELECT count(*) FROM d WHERE d.location_id = a.location_id) AS duplicate_rows,
       (SELECT count(*) FROM k WHERE k.location_id = a.location_id) AS corrected_keys,
       a.null_volume, a.negative_volume, a.over_capacity, a.late_rows, a.first_hour, a.last_hour,
       CASE WHEN a.first_hour IS NOT NULL
            THEN date_diff('hour', a.first_hour, a.last_hour) + 1 - a.present END AS missing_hours,
       EXISTS (SELECT 1 FROM sites s WHERE s.location_id = a.location_id) AS known_site
FROM a
