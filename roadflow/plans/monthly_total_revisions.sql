WITH months AS (
    SELECT DISTINCT location_id, date_trunc('month', datetime)::DATE AS month,
           date_trunc('month', loaded_at)::DATE AS arrival_month
    FROM readings
),
standing AS (
    SELECT m.location_id, m.month, m.arrival_month, r.traffic_volume
    FROM months m JOIN readings r ON r.location_id = m.location_id
         AND date_trunc('month', r.datetime) = m.month AND date_trunc('month', r.loaded_at) <= m.arrival_month
    QUALIFY row_number() OVER (PARTITION BY m.location_id, m.month, m.arrival_month, r.datetime
                               ORDER BY r.loaded_at DESC, r.reading_id DESC) = 1
),
totals AS (
    SELECT location_id, month, arrival_month, count(*) AS readings,
           coalesce(sum(traffic_volume) FILTER (traffic_volume >= 0), 0)::BIGINT AS total_volume
    FROM standing GROUP BY ALL
)
SELECT *, total_volume - lag(total_volume) OVER (PARTITION BY location_id, month ORDER BY arrival_month) AS change
FROM totals
