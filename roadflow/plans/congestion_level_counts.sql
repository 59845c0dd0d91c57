WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
j AS (
    SELECT c.location_id, least(c.traffic_volume, s.lanes * 1800) AS v, s.lanes * 1800 AS cap
    FROM cur c JOIN sites s ON s.location_id = c.location_id AND s.lanes > 0
    WHERE c.traffic_volume >= 0
),
l AS (
    SELECT location_id,
           CASE WHEN 100 * v > 90 * cap THEN 'Severe' WHEN 100 * v > 75 * cap THEN 'High'
                WHEN 100 * v > 50 * cap THEN 'Medium' WHEN 100 * v > 25 * cap THEN 'Low'
                ELSE 'Free Flow' END AS congestion_level
    FROM j
)
SELECT location_id, congestion_level, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS share
FROM l GROUP BY 1, 2
