WITH r AS (SELECT DISTINCT reading_id, location_id, datetime, traffic_volume, weather_main
           FROM readings WHERE datetime IS NOT NULL)
SELECT r.reading_id,
       0.008
       * CASE WHEN hour(r.datetime) BETWEEN 7 AND 9 OR hour(r.datetime) BETWEEN 16 AND 18 THEN 2 ELSE 1 END
       * CASE WHEN lower(trim(r.weather_main)) IN ('snow', 'fog', 'thunderstorm') THEN 3 ELSE 1 END
       * CASE WHEN s.lanes <> 0 AND 100 * r.traffic_volume::HUGEINT * sign(s.lanes) > 85 * s.lanes * 1800 * sign(s.lanes) THEN 2 ELSE 1 END AS risk
FROM r LEFT JOIN sites s ON s.location_id = r.location_id
