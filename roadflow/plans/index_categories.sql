WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
cats AS (
    SELECT 'location_id' AS column_name, location_id AS value FROM cur
    UNION ALL SELECT 'weather_main', weather_main FROM cur
    UNION ALL SELECT 'season', CASE WHEN month(datetime) IN (12, 1, 2) THEN 'Winter'
                WHEN month(datetime) IN (3, 4, 5) THEN 'Spring'
                WHEN month(datetime) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END FROM cur
),
idx AS (
    SELECT column_name, value, count(*) AS frequency,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INTEGER AS idx
    FROM cats WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM idx
