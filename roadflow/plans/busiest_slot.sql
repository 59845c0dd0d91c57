WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
cells AS (
    SELECT (isodow(datetime) - 1)::INTEGER AS day_of_week, hour(datetime)::INTEGER AS hour,
           CASE WHEN count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END) > 0 THEN (2 * 10 * sum(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)::HUGEINT + count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) // (2 * count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) / 10.0 END AS avg_traffic, min(dayname(datetime)) AS day_name
    FROM cur GROUP BY 1, 2
),
peaks AS (
    SELECT day_of_week, hour, avg_traffic, day_name FROM cells
    WHERE avg_traffic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day_of_week ORDER BY avg_traffic DESC, hour) = 1
)
SELECT day_name AS peak_day, hour AS peak_hour, avg_traffic AS peak_volume
FROM peaks ORDER BY avg_traffic DESC, day_of_week LIMIT 1
