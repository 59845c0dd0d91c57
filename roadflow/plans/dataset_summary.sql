WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
)
SELECT count(*) AS total_records, count(DISTINCT location_id) AS locations,
       count(DISTINCT year(datetime)) AS years, 17 AS features,
       min(datetime) AS first_hour, max(datetime) AS last_hour
FROM cur
