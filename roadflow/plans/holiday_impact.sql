WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
j AS (
    SELECT c.*, coalesce(h.holiday_name, 'None') AS holiday_name
    FROM cur c LEFT JOIN holidays h ON h.holiday_date = CAST(c.datetime AS DATE)
),
g AS (
    SELECT holiday_name, count(DISTINCT CAST(datetime AS DATE)) AS days, count(*) AS records,
           CASE WHEN count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END) > 0 THEN (2 * 10 * sum(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)::HUGEINT + count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) // (2 * count(CASE WHEN traffic_volume >= 0 THEN traffic_volume END)) / 10.0 END AS avg_traffic, avg(CASE WHEN traffic_volume >= 0 THEN traffic_volume END) AS mean_raw
    FROM j GROUP BY holiday_name
)
SELECT holiday_name, days, records, avg_traffic,
       CASE WHEN (SELECT mean_raw FROM g WHERE holiday_name = 'None') <> 0
            THEN mean_raw / (SELECT mean_raw FROM g WHERE holiday_name = 'None') END AS ratio_to_normal
FROM g
