WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
cells AS (
    SELECT (isodow(datetime) - 1)::INTEGER AS day_of_week, hour(datetime)::INTEGER AS hour,
           CASE WHEN count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END) > 0 THEN (2 * 1 * sum(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)::HUGEINT + count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) // (2 * count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) / 1.0 END AS avg_traffic,
           CASE WHEN count(occupancy_pct) > 0 THEN sign(CAST(sum(CAST(occupancy_pct AS DECIMAL(18,6))) * 1000000 AS HUGEINT)) * ((2 * 10 * abs(CAST(sum(CAST(occupancy_pct AS DECIMAL(18,6))) * 1000000 AS HUGEINT)) + count(occupancy_pct) * 1000000) // (2 * count(occupancy_pct) * 1000000)) / 10.0 END AS avg_occ,
           min(dayname(datetime)) AS day_name
    FROM cur GROUP BY 1, 2
)
SELECT day_of_week, hour, avg_traffic, avg_occ, day_name,
       CASE WHEN avg_traffic > 4500 THEN 'High' WHEN avg_traffic > 2000 THEN 'Medium'
            WHEN avg_traffic IS NOT NULL THEN 'Low' END AS congestion
FROM cells
