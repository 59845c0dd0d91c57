WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
agg AS (
    SELECT upper(trim(road)) AS road, count(DISTINCT location_id) AS sites, count(*) AS records,
           CASE WHEN count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END) > 0 THEN (2 * 10 * sum(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)::HUGEINT + count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) // (2 * count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) / 10.0 END AS avg_traffic, max(CASE WHEN traffic_volume >= 0 THEN traffic_volume END) AS max_traffic,
           sum(incident_flag) AS total_incidents
    FROM cur GROUP BY 1
)
SELECT *, records / (SELECT count(*) FROM cur) AS share FROM agg
