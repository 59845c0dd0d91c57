WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
w AS (
    SELECT location_id, CAST(datetime AS DATE) - (isodow(datetime) - 1)::INTEGER AS week_start,
           count(*) AS readings, coalesce(sum(CASE WHEN traffic_volume >= 0 THEN traffic_volume END), 0) AS total_volume, CASE WHEN count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END) > 0 THEN (2 * 10 * sum(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)::HUGEINT + count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) // (2 * count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) / 10.0 END AS avg_traffic
    FROM cur GROUP BY 1, 2
)
SELECT *, CASE WHEN lag(total_volume) OVER (PARTITION BY location_id ORDER BY week_start) > 0
               THEN (total_volume - lag(total_volume) OVER (PARTITION BY location_id ORDER BY week_start)) * 100.0
                    / lag(total_volume) OVER (PARTITION BY location_id ORDER BY week_start) END AS change_pct
FROM w
