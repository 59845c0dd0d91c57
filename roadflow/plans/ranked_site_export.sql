WITH cur AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY loaded_at DESC, reading_id DESC) = 1
),
agg AS (
    SELECT location_id, count(*) AS records, min(datetime) AS first_hour, max(datetime) AS last_hour,
           sum(traffic_volume) FILTER (traffic_volume >= 0)::HUGEINT AS total,
           count(*) FILTER (traffic_volume >= 0) AS n
    FROM cur GROUP BY location_id
),
report AS (
    SELECT *, CASE WHEN n > 0 THEN (20 * total + n) // (2 * n) / 10.0 END AS avg_traffic FROM agg
)
SELECT row_number() OVER (ORDER BY avg_traffic DESC NULLS LAST, r.location_id) AS position, r.location_id,
       s.location_name, avg_traffic, records, first_hour, last_hour
FROM report r LEFT JOIN sites s ON s.location_id = r.location_id
