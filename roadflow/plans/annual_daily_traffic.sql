WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
slots AS (
    SELECT location_id, date_trunc('month', datetime)::DATE AS m, isodow(datetime) AS d, hour(datetime) AS h,
           avg(traffic_volume) AS mean
    FROM cur WHERE traffic_volume >= 0 GROUP BY ALL
),
complete AS (SELECT location_id, m FROM slots GROUP BY ALL HAVING count(*) = 168),
weekdays AS (SELECT location_id, m, d, sum(mean) AS total FROM slots GROUP BY ALL),
days AS (
    SELECT location_id, m, unnest(generate_series(m, last_day(m), INTERVAL 1 DAY)) AS day FROM complete
)
SELECT location_id, year(m)::INTEGER AS year, count(DISTINCT m)::INTEGER AS months, avg(total) AS aadt
FROM days JOIN weekdays USING (location_id, m) WHERE isodow(day) = d GROUP BY 1, 2
