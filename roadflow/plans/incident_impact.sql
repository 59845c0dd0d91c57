WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
)
SELECT upper(trim(road)) AS road,
       count(*) FILTER (WHERE incident_flag = 1) AS incident_hours,
       count(*) FILTER (WHERE incident_flag <> 1) AS normal_hours,
       CASE WHEN count(CASE WHEN incident_flag = 1 THEN avg_speed_kmh END) > 0 THEN sign(CAST(sum(CAST(CASE WHEN incident_flag = 1 THEN avg_speed_kmh END AS DECIMAL(18,6))) * 1000000 AS HUGEINT)) * ((2 * 10 * abs(CAST(sum(CAST(CASE WHEN incident_flag = 1 THEN avg_speed_kmh END AS DECIMAL(18,6))) * 1000000 AS HUGEINT)) + count(CASE WHEN incident_flag = 1 THEN avg_speed_kmh END) * 1000000) // (2 * count(CASE WHEN incident_flag = 1 THEN avg_speed_kmh END) * 1000000)) / 10.0 END AS incident_speed,
       CASE WHEN count(CASE WHEN incident_flag <> 1 THEN avg_speed_kmh END) > 0 THEN sign(CAST(sum(CAST(CASE WHEN incident_flag <> 1 THEN avg_speed_kmh END AS DECIMAL(18,6))) * 1000000 AS HUGEINT)) * ((2 * 10 * abs(CAST(sum(CAST(CASE WHEN incident_flag <> 1 THEN avg_speed_kmh END AS DECIMAL(18,6))) * 1000000 AS HUGEINT)) + count(CASE WHEN incident_flag <> 1 THEN avg_speed_kmh END) * 1000000) // (2 * count(CASE WHEN incident_flag <> 1 THEN avg_speed_kmh END) * 1000000)) / 10.0 END AS normal_speed,
       CASE WHEN count(CASE WHEN incident_flag = 1 THEN CASE WHEN traffic_volume >= 0 THEN traffic_volume END END) > 0 THEN (2 * 10 * sum(CASE WHEN incident_flag = 1 THEN CASE WHEN traffic_volume >= 0 THEN traffic_volume END END)::HUGEINT + count(CASE WHEN incident_flag = 1 THEN CASE WHEN traffic_volume >= 0 THEN traffic_volume END END)) // (2 * count(CASE WHEN incident_flag = 1 THEN CASE WHEN traffic_volume >= 0 THEN traffic_volume END END)) / 10.0 END AS incident_traffic,
       CASE WHEN count(CASE WHEN incident_flag <> 1 THEN CASE WHEN traffic_volume >= 0 THEN traffic_volume END END) > 0 THEN (2 * 10 * sum(CASE WHEN incident_flag <> 1 THEN CASE WHEN traffic_volume >= 0 THEN traffic_volume END END)::HUGEINT + count(CASE WHEN incident_flag <> 1 THEN CASE WHEN traffic_volume >= 0 THEN traffic_volume END END)) // (2 * count(CASE WHEN incident_flag <> 1 THEN CASE WHEN traffic_volume >= 0 THEN traffic_volume END END)) / 10.0 END AS normal_traffic
FROM cur WHERE incident_flag IS NOT NULL GROUP BY 1
