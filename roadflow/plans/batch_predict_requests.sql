WITH r AS (
    SELECT request_id, ((coalesce(hour, 8) % 24) + 24) % 24 AS h, coalesce(day, 2) AS d,
           coalesce(weather, 'Clear') AS w
    FROM forecast_requests
),
b AS (
    SELECT r.request_id,
           CASE WHEN r.d IN (6, 7) THEN floor(p.base_volume::DOUBLE * 0.5) ELSE p.base_volume::DOUBLE END AS base,
           coalesce(f.factor, 1.0) AS factor
    FROM r LEFT JOIN hour_profile p ON p.hour = r.h LEFT JOIN forecast_factors f ON f.weather_main = r.w
),
p AS (SELECT request_id, greatest(50, floor(base * factor))::INTEGER AS prediction FROM b)
SELECT request_id, prediction,
       CASE WHEN prediction > 4500 THEN 'High' WHEN prediction > 2000 THEN 'Medium' ELSE 'Low' END AS congestion
FROM p
