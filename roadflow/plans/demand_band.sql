WITH r AS (SELECT DISTINCT reading_id, location_id, datetime, traffic_volume, weather_desc
           FROM readings WHERE datetime IS NOT NULL),
b AS (
    SELECT r.*, (s.lanes * 1800)::HUGEINT AS cap, hour(r.datetime) AS hr, isodow(r.datetime) - 1 AS dow,
           CAST(CAST(h.traffic_factor AS DECIMAL(10,6)) * 1000000 AS HUGEINT) AS f6,
           CAST(CAST(coalesce(w.traffic_factor, 1.0) AS DECIMAL(10,6)) * 1000000 AS HUGEINT) AS w6
    FROM r JOIN sites s ON s.location_id = r.location_id AND s.lanes IS NOT NULL
    LEFT JOIN holidays h ON h.holiday_date = CAST(r.datetime AS DATE)
    LEFT JOIN weather_conditions w ON w.weather_desc = lower(trim(r.weather_desc))
),
f AS (
    SELECT *, CASE WHEN f6 IS NOT NULL THEN (cap * 6 * f6) // 10000000
            WHEN dow >= 5 AND hr BETWEEN 10 AND 18 THEN (cap * 35) // 100
            WHEN dow >= 5 AND (hr BETWEEN 8 AND 9 OR hr BETWEEN 19 AND 21) THEN (cap * 20) // 100
            WHEN dow >= 5 THEN (cap * 4) // 100
            WHEN hr BETWEEN 6 AND 9 THEN (cap * 70) // 100
            WHEN hr BETWEEN 15 AND 18 THEN (cap * 75) // 100
            WHEN hr BETWEEN 10 AND 14 THEN (cap * 45) // 100
            WHEN hr BETWEEN 19 AND 22 THEN (cap * 25) // 100
            WHEN hr = 5 THEN (cap * 15) // 100
            ELSE (cap * 3) // 100 END AS base_low,
           CASE WHEN f6 IS NOT NULL THEN (cap * 9 * f6) // 10000000
            WHEN dow >= 5 AND hr BETWEEN 10 AND 18 THEN (cap * 55) // 100
            WHEN dow >= 5 AND (hr BETWEEN 8 AND 9 OR hr BETWEEN 19 AND 21) THEN (cap * 40) // 100
            WHEN dow >= 5 THEN (cap * 10) // 100
            WHEN hr BETWEEN 6 AND 9 THEN (cap * 95) // 100
            WHEN hr BETWEEN 15 AND 18 THEN (cap * 100) // 100
            WHEN hr BETWEEN 10 AND 14 THEN (cap * 65) // 100
            WHEN hr BETWEEN 19 AND 22 THEN (cap * 45) // 100
            WHEN hr = 5 THEN (cap * 30) // 100
            ELSE (cap * 10) // 100 END AS base_high
    FROM b
),
g AS (
    SELECT *, least(cap, (base_low * w6 * 92) // 100000000)::INTEGER AS band_low,
              least(cap, (base_high * w6 * 108) // 100000000)::INTEGER AS band_high
    FROM f
)
SELECT reading_id, band_low, band_high,
       CASE WHEN traffic_volume IS NOT NULL THEN traffic_volume < band_low OR traffic_volume > band_high END AS outside
FROM g
